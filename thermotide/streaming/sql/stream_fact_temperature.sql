-- uses: winning_temperature_updates
WITH stg_temperature AS (SELECT * FROM winning_temperature_updates)
SELECT * FROM ({fact_temperature})
