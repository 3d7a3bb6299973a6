-- uses: ingest_temperature
SELECT * FROM ingest_temperature
