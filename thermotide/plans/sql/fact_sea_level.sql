WITH closing_rows AS (
    SELECT * FROM stg_sea_level
    QUALIFY day = max(day) OVER (PARTITION BY entity, year(day))
), levels AS (
    SELECT entity, year(day) AS year,
        coalesce(max(nullif(sea_level_change, 'NaN')),
                 max(nullif(sea_level_church_and_white_2011, 'NaN'))) AS level
    FROM closing_rows
    GROUP BY ALL
    HAVING level IS NOT NULL
)
SELECT year, entity, round(level, 4) AS sea_level_change,
    round(level - lag(level) OVER (PARTITION BY entity ORDER BY year), 4) AS yoy_change_mm
FROM levels
