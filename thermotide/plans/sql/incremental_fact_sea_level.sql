-- uses: upsert_sea_level_staging
WITH stg_sea_level AS (SELECT * FROM upsert_sea_level_staging)
SELECT * FROM ({fact_sea_level})
