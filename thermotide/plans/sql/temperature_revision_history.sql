WITH publications AS (
    SELECT entity, year, published_at, update_id, nullif(global_temperature_anomaly, 'NaN') AS value
    FROM temperature_updates
    WHERE entity IS NOT NULL AND year IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY entity, year, published_at ORDER BY update_id DESC)
), openings AS (
    SELECT * FROM publications
    WINDOW earlier AS (PARTITION BY entity, year ORDER BY published_at)
    QUALIFY row_number() OVER earlier = 1 OR value IS DISTINCT FROM lag(value) OVER earlier
)
SELECT entity, year, row_number() OVER series AS version, update_id,
    value AS global_temperature_anomaly,
    published_at AS valid_from, lead(published_at) OVER series AS valid_to
FROM openings
WINDOW series AS (PARTITION BY entity, year ORDER BY published_at)
