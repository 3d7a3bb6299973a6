-- uses: ingest_sea_level
SELECT * FROM ingest_sea_level
