-- uses: refresh_temperature, refresh_sea_level
WITH early AS (SELECT unnest(['read', 'normalised', 'lake', 'staged']) AS stage)
SELECT 'temperature' AS dataset, stage, (SELECT count(*) FROM temperature_extract) AS row_count
FROM early
UNION ALL SELECT 'sea_level', stage, (SELECT count(*) FROM sea_level_extract) FROM early
UNION ALL SELECT 'temperature', 'mart', count(*) FROM refresh_temperature
UNION ALL SELECT 'sea_level', 'mart', count(*) FROM refresh_sea_level
