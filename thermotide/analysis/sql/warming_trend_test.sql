-- uses: annual_anomalies
WITH trends AS (
    SELECT entity, median((b.anomaly - a.anomaly) / (b.year - a.year)) AS sen_slope,
        sum(sign(b.anomaly - a.anomaly))::BIGINT AS s_statistic
    FROM annual_anomalies a JOIN annual_anomalies b USING (entity)
    WHERE a.year < b.year
    GROUP BY entity
), sizes AS (
    SELECT entity, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties
    FROM (SELECT entity, count(*) AS t FROM annual_anomalies GROUP BY entity, anomaly)
    GROUP BY entity
)
SELECT entity, n AS year_count, sen_slope, s_statistic,
    if(s_statistic = 0, 0,
        (s_statistic - sign(s_statistic)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
    ) AS z_score
FROM trends JOIN sizes USING (entity)
WHERE n >= 10
