-- Each cell becomes null, true if it is within bounds, or false.
WITH temperature AS (
    SELECT nullif(entity <> 'nan', false) AS entity, nullif(code <> 'nan', false) AS code,
        year BETWEEN 1850 AND 2099 AS year,
        abs(nullif(global_temperature_anomaly, 'NaN')) <= 10 AS global_temperature_anomaly
    FROM stg_temperature
), sea_level AS (
    SELECT nullif(entity <> 'nan', false) AS entity, nullif(code <> 'nan', false) AS code,
        year(day) BETWEEN 1850 AND 2099 AS day,
        abs(nullif(COLUMNS('sea_level_.*'), 'NaN')) <= 1000
    FROM stg_sea_level
), names AS (
    SELECT 'stg_temperature' AS table_name, column_name FROM (DESCRIBE stg_temperature)
    UNION ALL SELECT 'stg_sea_level', column_name FROM (DESCRIBE stg_sea_level)
), cells AS (
    SELECT 'stg_temperature' AS table_name, *
    FROM temperature UNPIVOT INCLUDE NULLS (is_fine FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_sea_level', *
    FROM sea_level UNPIVOT INCLUDE NULLS (is_fine FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(cells.column_name) AS row_count,
    row_count - count(is_fine) AS null_count,
    null_count / nullif(row_count, 0) AS null_rate,
    count(*) FILTER (NOT is_fine) AS out_of_bounds,
    row_count > 0 AND out_of_bounds <= 0.01 * row_count AND (
        null_count <= 0.05 * row_count
        OR column_name NOT IN ('entity', 'year', 'day', 'global_temperature_anomaly')) AS passed
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
