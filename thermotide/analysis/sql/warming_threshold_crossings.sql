-- uses: fact_temperature
WITH years AS (
    SELECT entity, threshold, year,
        bool_or(anomaly_5yr_avg >= threshold AND NOT isnan(anomaly_5yr_avg)) AS reaches
    FROM (SELECT *, unnest([1.0, 1.5, 2.0])::DOUBLE AS threshold FROM fact_temperature)
    GROUP BY ALL
), onwards AS (
    SELECT *, bool_and(reaches) OVER (PARTITION BY entity, threshold ORDER BY year DESC) AS lasts
    FROM years
)
SELECT entity, threshold, count(*) FILTER (reaches) AS year_count,
    min(year) FILTER (reaches) AS first_year, min(year) FILTER (lasts) AS lasting_since
FROM onwards
GROUP BY ALL
