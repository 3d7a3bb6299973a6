-- uses: merged_temperature
WITH stg_temperature AS (SELECT * FROM merged_temperature)
SELECT * FROM ({fact_temperature})
