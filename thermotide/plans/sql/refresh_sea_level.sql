-- uses: stage_sea_level
WITH stg_sea_level AS (SELECT * FROM stage_sea_level)
SELECT * FROM ({fact_sea_level})
