-- uses: finite_sea_level
SELECT entity, day, coalesce(max(blend), max(fallback)) AS level
FROM finite_sea_level
GROUP BY ALL
HAVING level IS NOT NULL
