-- uses: hemisphere_temperature_trend
SELECT
    year,
    avg(anomaly_5yr_avg) FILTER (entity = 'Northern Hemisphere') AS northern,
    avg(anomaly_5yr_avg) FILTER (entity = 'Southern Hemisphere') AS southern
FROM hemisphere_temperature_trend
GROUP BY year
