-- uses: finite_sea_level
SELECT entity, day, coalesce(blend, fallback) AS level FROM finite_sea_level WHERE level IS NOT NULL
