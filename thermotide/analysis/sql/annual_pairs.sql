-- uses: annual_anomalies, annual_levels
SELECT * FROM annual_anomalies JOIN annual_levels USING (entity, year)
