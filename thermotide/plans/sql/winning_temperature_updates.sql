SELECT * FROM temperature_updates
WHERE entity IS NOT NULL AND year IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY entity, year ORDER BY published_at DESC, update_id DESC)
