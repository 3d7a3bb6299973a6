-- uses: winning_sea_level_updates
SELECT * FROM stg_sea_level ANTI JOIN winning_sea_level_updates USING (entity, day)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at, received_at) REPLACE (coalesce(code, 'nan') AS code)
FROM winning_sea_level_updates
