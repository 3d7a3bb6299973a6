-- uses: fact_sea_level, incremental_fact_sea_level
SELECT entity, year,
    CASE WHEN o.year IS NULL THEN 'insert' WHEN n.year IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.sea_level_change AS old_level, n.sea_level_change AS new_level,
    o.yoy_change_mm AS old_yoy, n.yoy_change_mm AS new_yoy
FROM fact_sea_level o FULL JOIN incremental_fact_sea_level n USING (entity, year)
WHERE old_level IS DISTINCT FROM new_level OR old_yoy IS DISTINCT FROM new_yoy
