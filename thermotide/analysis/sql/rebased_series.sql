-- uses: annual_values
WITH baselines AS (
    SELECT 'temperature' AS dataset, entity, min(year) AS baseline_year, avg(anomaly) AS baseline
    FROM annual_anomalies WHERE year BETWEEN 1951 AND 1980 GROUP BY entity
    UNION ALL
    SELECT 'sea_level', entity, min(year), arg_min(level, year)
    FROM annual_levels WHERE year >= 1880 GROUP BY entity
)
SELECT dataset, entity, year, baseline_year, baseline, value - baseline AS rebased
FROM annual_values LEFT JOIN baselines USING (dataset, entity)
