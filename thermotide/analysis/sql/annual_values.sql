-- uses: annual_anomalies, annual_levels
SELECT 'temperature' AS dataset, entity, year, anomaly AS value FROM annual_anomalies
UNION ALL
SELECT 'sea_level', entity, year, level FROM annual_levels
