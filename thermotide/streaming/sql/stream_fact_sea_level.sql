-- uses: winning_sea_level_updates
WITH stg_sea_level AS (SELECT * FROM winning_sea_level_updates)
SELECT * FROM ({fact_sea_level})
