-- uses: ingest_temperature, ingest_sea_level
WITH releases (side, dataset, entity, period, value) AS (
    SELECT 'old', 'temperature', entity, year::TEXT, global_temperature_anomaly FROM stg_temperature
    UNION ALL
    SELECT 'new', 'temperature', entity, year::TEXT, global_temperature_anomaly
    FROM ingest_temperature
    UNION ALL SELECT 'old', 'sea_level', entity, day::TEXT, sea_level_change FROM stg_sea_level
    UNION ALL SELECT 'new', 'sea_level', entity, day::TEXT, sea_level_change FROM ingest_sea_level
), points AS (
    SELECT dataset, entity, period,
        max(value) FILTER (side = 'old') AS was, max(value) FILTER (side = 'new') AS becomes
    FROM releases
    WHERE period IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT dataset, entity,
    count(*) FILTER (was IS NULL) AS added_count,
    count(*) FILTER (becomes IS NULL) AS removed_count,
    count(*) FILTER (was <> becomes) AS revised_count,
    count(*) FILTER (was = becomes) AS unchanged_count,
    max(abs(becomes - was)) AS max_revision
FROM points
GROUP BY ALL
