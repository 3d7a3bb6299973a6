-- uses: readings
SELECT DISTINCT update_id, entity, day,
    CASE WHEN isfinite(sea_level_change) THEN sea_level_change
        WHEN isfinite(sea_level_church_and_white_2011) THEN sea_level_church_and_white_2011
    END AS level,
    staged_high
FROM sea_level_updates
JOIN (SELECT entity, max(level) AS staged_high FROM readings GROUP BY entity) USING (entity)
WHERE day IS NOT NULL AND level > staged_high
