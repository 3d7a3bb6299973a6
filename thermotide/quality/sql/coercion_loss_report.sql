-- uses: cell_meanings
WITH names AS (
    SELECT 'temperature' AS dataset, column_name FROM (DESCRIBE temperature_extract)
    UNION ALL SELECT 'sea_level', column_name FROM (DESCRIBE sea_level_extract)
), written AS (
    SELECT 'temperature' AS dataset, *
    FROM temperature_extract UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sea_level', *
    FROM sea_level_extract UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
), classed AS (
    SELECT dataset, column_name, cell,
        count(*) OVER (PARTITION BY dataset, column_name, cell) AS frequency,
        CASE WHEN cell IS NULL THEN 'missing'
            WHEN column_name IN ('entity', 'code') THEN 'valid'
            WHEN column_name = 'day' THEN if(as_day IS NULL, 'bad_time', 'valid')
            WHEN as_number IS NULL THEN 'junk'
            WHEN column_name = 'year' AND as_year IS NULL THEN 'bad_time'
            ELSE 'valid' END AS kind
    FROM written LEFT JOIN cell_meanings ON cell = content
)
SELECT dataset, column_name,
    count(*) FILTER (kind = 'valid') AS valid_count,
    count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind = 'junk') AS junk_count,
    count(*) FILTER (kind = 'bad_time') AS bad_time_count,
    first(cell ORDER BY frequency DESC, cell) FILTER (kind = 'junk') AS top_junk
FROM names LEFT JOIN classed USING (dataset, column_name)
GROUP BY ALL
