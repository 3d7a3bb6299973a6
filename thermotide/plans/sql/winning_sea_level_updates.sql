SELECT * FROM sea_level_updates
WHERE entity IS NOT NULL AND day IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY entity, day ORDER BY published_at DESC, update_id DESC)
