-- uses: fact_temperature, fact_sea_level
SELECT * FROM fact_temperature FULL JOIN fact_sea_level USING (year, entity)
WHERE year BETWEEN 1993 AND 2020
