WITH cleaned AS (
    SELECT unnest(['month', 'quarter', 'year']) AS grain, entity, code, day,
        nullif(sea_level_church_and_white_2011, 'NaN') AS sea_level_church_and_white_2011,
        nullif(sea_level_uhslc, 'NaN') AS sea_level_uhslc,
        nullif(sea_level_change, 'NaN') AS sea_level_change
    FROM stg_sea_level
    WHERE day IS NOT NULL
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start, * EXCLUDE (grain)
FROM cleaned
QUALIFY 1 = row_number() OVER (
    PARTITION BY grain, entity, period_start
    ORDER BY day DESC, sea_level_change DESC, sea_level_church_and_white_2011 DESC,
        sea_level_uhslc DESC, code DESC
)
