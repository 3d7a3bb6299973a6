SELECT entity, year, max(global_temperature_anomaly) AS anomaly
FROM stg_temperature
WHERE year IS NOT NULL AND abs(global_temperature_anomaly) <= 10
GROUP BY ALL
