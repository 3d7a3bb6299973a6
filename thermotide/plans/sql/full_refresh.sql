-- uses: refresh_temperature, refresh_sea_level
SELECT 'temperature' AS dataset, * FROM refresh_temperature
UNION ALL BY NAME
SELECT 'sea_level' AS dataset, * FROM refresh_sea_level
