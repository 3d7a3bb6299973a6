WITH named AS (
    SELECT * REPLACE (coalesce(entity, 'nan') AS entity) FROM indicator_readings
), closing_rows AS (
    SELECT * FROM named
    QUALIFY day = max(day) OVER (PARTITION BY indicator_name, entity, year(day))
), annual AS (
    SELECT indicator_name, entity, year(day) AS year, max(reading) AS annual_value
    FROM closing_rows
    WHERE isfinite(reading)
    GROUP BY ALL
)
SELECT *,
    avg(annual_value) OVER (series ROWS 4 PRECEDING) AS avg_5yr,
    annual_value - lag(annual_value) OVER series AS yoy_change
FROM annual
WINDOW series AS (PARTITION BY indicator_name, entity ORDER BY year)
