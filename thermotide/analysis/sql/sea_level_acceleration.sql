-- The quadratic term is the slope of level on what a line in t leaves of t squared.
-- uses: annual_levels
WITH timed AS (
    SELECT entity, level, year - 2000 AS t FROM annual_levels
    QUALIFY count(*) OVER (PARTITION BY entity) >= 30
), bent AS (
    SELECT *, t * t - t * regr_slope(t * t, t) OVER (PARTITION BY entity) AS bend FROM timed
)
SELECT entity, count(*) AS year_count, regr_slope(level, t) AS mean_rate,
    mean_rate - regr_slope(level, bend) * regr_slope(t * t, t) AS rate_in_2000,
    2 * regr_slope(level, bend) AS acceleration
FROM bent
GROUP BY entity
