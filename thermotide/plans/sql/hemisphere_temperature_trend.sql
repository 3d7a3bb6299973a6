-- uses: fact_temperature
SELECT year, entity, anomaly_5yr_avg
FROM fact_temperature
WHERE entity IN ('Northern Hemisphere', 'Southern Hemisphere')
