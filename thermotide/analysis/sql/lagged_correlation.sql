-- uses: annual_anomalies, annual_levels
WITH lags AS (
    SELECT entity, l.year - a.year AS lag_years, count(*) AS pair_count,
        CASE WHEN min(anomaly) < max(anomaly) AND min(level) < max(level)
            THEN corr(anomaly, level) END AS correlation
    FROM annual_anomalies a JOIN annual_levels l USING (entity)
    WHERE l.year - a.year BETWEEN 0 AND 20
    GROUP BY 1, 2
    HAVING pair_count >= 10
)
SELECT *, correlation IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY entity ORDER BY round(correlation, 9) DESC, lag_years) AS is_best
FROM lags
