-- uses: readings, annual_levels
SELECT r.entity, year(day) AS year, count(*) AS reading_count, avg(r.level) AS mean_level,
    min(r.level) AS min_level, max(r.level) AS max_level,
    max(a.level) - mean_level AS year_end_gap
FROM readings r LEFT JOIN annual_levels a ON a.entity = r.entity AND a.year = year(day)
GROUP BY 1, 2
