-- uses: annual_anomalies
SELECT a.year, count(*) AS entity_count,
    quantile_cont(a.anomaly, 0.05) AS p05,
    quantile_cont(a.anomaly, 0.5) AS p50,
    quantile_cont(a.anomaly, 0.95) AS p95,
    sum((a.anomaly > world.anomaly)::INT)::BIGINT AS above_world_count
FROM annual_anomalies a
LEFT JOIN annual_anomalies world ON world.entity = 'World' AND world.year = a.year
WHERE a.entity NOT IN ('World', 'Northern Hemisphere', 'Southern Hemisphere', 'nan')
GROUP BY a.year
