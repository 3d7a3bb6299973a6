-- uses: fact_temperature, fact_sea_level
SELECT 'temperature' AS dataset, * FROM fact_temperature
UNION ALL BY NAME
SELECT 'sea_level' AS dataset, * FROM fact_sea_level
