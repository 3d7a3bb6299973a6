SELECT
    year,
    entity,
    round(global_temperature_anomaly, 6) AS temperature_anomaly,
    round(avg(global_temperature_anomaly) OVER recent, 6) AS anomaly_5yr_avg
FROM stg_temperature
WHERE year IS NOT NULL AND NOT isnan(global_temperature_anomaly)
WINDOW recent AS (PARTITION BY entity ORDER BY year, global_temperature_anomaly ROWS 4 PRECEDING)
