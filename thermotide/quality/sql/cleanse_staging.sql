-- uses: entity_spelling_variants
WITH stacked AS (
    SELECT 'temperature' AS dataset, entity, year, NULL::DATE AS day, 10 AS bound,
        nullif(global_temperature_anomaly, 'NaN') AS measure
    FROM stg_temperature
    UNION ALL
    SELECT 'sea_level', entity, NULL, day, 1000,
        coalesce(nullif(sea_level_change, 'NaN'), nullif(sea_level_church_and_white_2011, 'NaN'))
    FROM stg_sea_level
), checked AS (
    SELECT dataset, entity, coalesce(preferred_entity, entity) AS clean_entity, year, day, measure,
        CASE WHEN entity = 'nan' OR coalesce(year, year(day)) IS NULL THEN 'no_key'
            WHEN measure IS NULL THEN 'no_value'
            WHEN coalesce(year, year(day)) NOT BETWEEN 1850 AND 2099 OR abs(measure) > bound
                THEN 'out_of_bounds' END AS fault
    FROM stacked LEFT JOIN entity_spelling_variants USING (entity)
), ranked AS MATERIALIZED (
    SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY dataset, clean_entity, year, day, fault ORDER BY measure DESC, entity
    ) > 1 THEN 'repeat' END) AS early
    FROM checked
), daily_levels AS (
    SELECT clean_entity AS entity, day, measure AS level
    FROM ranked
    WHERE dataset = 'sea_level' AND early IS NULL
), spikes AS ({sea_level_spikes}), runs AS ({stuck_reading_runs})
SELECT ranked.* EXCLUDE (early), coalesce(early,
    CASE WHEN spikes.entity IS NOT NULL THEN 'spike' WHEN runs.entity IS NOT NULL THEN 'stuck'
        ELSE 'kept' END) AS verdict
FROM ranked
LEFT JOIN spikes ON spikes.entity = clean_entity AND spikes.day = ranked.day
LEFT JOIN runs ON runs.entity = clean_entity AND ranked.day > first_day AND ranked.day <= last_day
