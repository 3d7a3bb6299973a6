-- uses: annual_values
SELECT dataset, entity, year, value AS record_value, max(value) OVER earlier AS previous_high,
    -(max([value + 0.0, -year]) OVER earlier)[2]::BIGINT AS previous_year
FROM annual_values
WINDOW earlier AS (
    PARTITION BY dataset, entity ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY record_value > previous_high
