-- uses: winning_temperature_updates
SELECT * FROM stg_temperature ANTI JOIN winning_temperature_updates USING (entity, year)
UNION ALL BY NAME
SELECT * FROM winning_temperature_updates
