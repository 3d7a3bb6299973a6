-- uses: annual_values
WITH holes AS (
    SELECT *, lead(year) OVER series AS next_year, lead(value) OVER series AS next_value
    FROM annual_values
    WINDOW series AS (PARTITION BY dataset, entity ORDER BY year)
    QUALIFY next_year - year BETWEEN 2 AND 6
)
SELECT dataset, entity, year, value AS annual_value, false AS is_filled FROM annual_values
UNION ALL
SELECT dataset, entity, filled,
    (value * (next_year - filled) + next_value * (filled - year)) / (next_year - year), true
FROM (SELECT *, unnest(range(year + 1, next_year)) AS filled FROM holes)
