WITH paused AS (
    SELECT *, epoch_us(published_at) - epoch_us(lag(published_at) OVER series) > 1800e6 AS starts
    FROM (SELECT DISTINCT * FROM sea_level_updates WHERE entity IS NOT NULL)
    WINDOW series AS (PARTITION BY entity ORDER BY published_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY entity ORDER BY published_at) AS burst
    FROM paused
)
SELECT entity, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
    count(*) AS update_count, min(day) AS earliest_day
FROM numbered
GROUP BY entity, burst
