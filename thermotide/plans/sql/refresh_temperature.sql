-- uses: stage_temperature
WITH stg_temperature AS (SELECT * FROM stage_temperature)
SELECT * FROM ({fact_temperature})
