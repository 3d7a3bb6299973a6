-- uses: daily_levels
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY day)
        - row_number() OVER (PARTITION BY entity, level + 0.0 ORDER BY day) AS run
    FROM daily_levels
)
SELECT entity, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count, level
FROM numbered
GROUP BY entity, level, run
HAVING day_count >= 4
