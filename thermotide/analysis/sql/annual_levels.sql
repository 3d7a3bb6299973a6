-- uses: daily_levels
SELECT entity, year, level
FROM (SELECT entity, year(day) AS year, max(day) AS day FROM finite_sea_level GROUP BY 1, 2)
JOIN daily_levels USING (entity, day)
