WITH keyed (dataset, entity, period, value, measures) AS (
    SELECT 'temperature', entity, year::TEXT, global_temperature_anomaly,
        [global_temperature_anomaly]
    FROM stg_temperature
    UNION ALL
    SELECT 'sea_level', entity, day::TEXT, sea_level_change,
        [sea_level_church_and_white_2011, sea_level_uhslc, sea_level_change]
    FROM stg_sea_level
)
SELECT dataset, entity, period, count(*) AS row_count,
    count(DISTINCT list_transform(measures, lambda m: nullif(m, 'NaN') + 0.0)) AS variant_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM keyed
WHERE period IS NOT NULL
GROUP BY dataset, entity, period
HAVING row_count > 1
