-- uses: readings, annual_anomalies
SELECT r.entity, day, level, a.year AS anomaly_year, anomaly AS temperature_anomaly
FROM readings r ASOF LEFT JOIN annual_anomalies a ON a.entity = r.entity AND year(day) >= a.year
