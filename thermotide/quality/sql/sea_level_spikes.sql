-- uses: daily_levels
SELECT entity, day, level, median(level) OVER around AS local_median,
    level - local_median AS deviation
FROM daily_levels
WINDOW around AS (PARTITION BY entity ORDER BY day ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY abs(deviation) > 200 AND count(*) OVER around >= 5
