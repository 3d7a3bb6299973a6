-- uses: ingest_temperature, ingest_sea_level
WITH more_temperature AS (
    SELECT * FROM stg_temperature
    UNION ALL
    SELECT * FROM ingest_temperature ANTI JOIN stg_temperature USING (entity, year)
    WHERE year IS NOT NULL
), more_sea_level AS (
    SELECT * FROM stg_sea_level
    UNION ALL
    SELECT * FROM ingest_sea_level n
    ANTI JOIN stg_sea_level s ON s.entity = n.entity AND year(s.day) = year(n.day)
    WHERE n.day IS NOT NULL
)
SELECT 'temperature' AS dataset, *
FROM (WITH stg_temperature AS (SELECT * FROM more_temperature) SELECT * FROM ({fact_temperature}))
UNION ALL BY NAME
SELECT 'sea_level' AS dataset, *
FROM (WITH stg_sea_level AS (SELECT * FROM more_sea_level) SELECT * FROM ({fact_sea_level}))
