WITH marked AS (
    SELECT entity, year(day) AS year, day,
        NOT isnan(sea_level_change) AS has_blend,
        NOT isnan(sea_level_church_and_white_2011) AS has_fallback,
        day = max(day) OVER (PARTITION BY entity, year(day)) AS is_last
    FROM stg_sea_level
    WHERE day IS NOT NULL
)
SELECT entity, year, max(day) AS last_day,
    CASE WHEN bool_or(is_last AND has_blend) THEN 'blend'
        WHEN bool_or(is_last AND has_fallback) THEN 'fallback' ELSE 'dropped' END AS outcome,
    count(*) AS row_count,
    count(*) FILTER (has_blend OR has_fallback) AS usable_count,
    max(day) FILTER (has_blend OR has_fallback) AS last_usable_day
FROM marked
GROUP BY ALL
