-- uses: fact_temperature, fact_sea_level, refresh_temperature, refresh_sea_level
WITH published(release_name, table_name, entity, year) AS (
    SELECT 'older', 'climate_staging.stg_temperature', entity, year FROM stg_temperature
    UNION ALL SELECT 'older', 'climate_staging.stg_sea_level', entity, year(day) FROM stg_sea_level
    UNION ALL SELECT 'older', 'climate_mart.fact_temperature', entity, year FROM fact_temperature
    UNION ALL SELECT 'older', 'climate_mart.fact_sea_level', entity, year FROM fact_sea_level
    UNION ALL SELECT 'newer', 'climate_staging.stg_temperature', entity, year FROM stage_temperature
    UNION ALL SELECT 'newer', 'climate_staging.stg_sea_level', entity, year(day) FROM stage_sea_level
    UNION ALL SELECT 'newer', 'climate_mart.fact_temperature', entity, year FROM refresh_temperature
    UNION ALL SELECT 'newer', 'climate_mart.fact_sea_level', entity, year FROM refresh_sea_level
)
SELECT release_name, table_name, entity,
    count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM published
GROUP BY ALL
