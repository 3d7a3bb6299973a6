-- uses: annual_pairs
WITH periods AS (
    SELECT 'all' AS period, * FROM annual_pairs
    UNION ALL
    SELECT 'reporting', * FROM annual_pairs WHERE year BETWEEN 1993 AND 2020
)
SELECT entity, period, count(*) AS pair_count,
    CASE WHEN pair_count >= 3 AND count(DISTINCT anomaly) > 1 AND count(DISTINCT level) > 1
        THEN corr(level, anomaly) END AS correlation,
    CASE WHEN pair_count >= 3 AND count(DISTINCT anomaly) > 1
        THEN regr_slope(level, anomaly) END AS mm_per_degree,
    CASE WHEN mm_per_degree IS NOT NULL THEN regr_intercept(level, anomaly) END AS intercept_mm
FROM periods
GROUP BY entity, period
