-- uses: readings
SELECT entity, day, count(*) OVER span AS reading_count, avg(level) OVER span AS trailing_mean
FROM readings
WINDOW span AS (PARTITION BY entity ORDER BY day RANGE INTERVAL 364 DAYS PRECEDING)
QUALIFY row_number() OVER (PARTITION BY entity, day) = 1
