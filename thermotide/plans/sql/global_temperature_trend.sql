-- uses: fact_temperature
SELECT year, anomaly_5yr_avg FROM fact_temperature WHERE entity = 'World'
