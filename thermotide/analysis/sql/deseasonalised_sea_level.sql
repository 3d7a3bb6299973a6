-- uses: readings
WITH months AS (
    SELECT entity, date_trunc('month', day)::DATE AS month_start, year(day) AS year,
        month(day) AS month, avg(level) AS mean_level
    FROM readings
    GROUP BY ALL
), usable_years AS (
    SELECT entity, year, avg(mean_level) AS year_mean FROM months GROUP BY ALL HAVING count(*) >= 4
), seasons AS (
    SELECT entity, month, avg(mean_level - year_mean) AS seasonal_effect
    FROM months JOIN usable_years USING (entity, year)
    GROUP BY ALL
)
SELECT entity, month_start, mean_level, seasonal_effect,
    mean_level - seasonal_effect AS adjusted_level
FROM months LEFT JOIN seasons USING (entity, month)
