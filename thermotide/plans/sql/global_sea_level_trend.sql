-- uses: fact_sea_level
SELECT year, sea_level_change FROM fact_sea_level WHERE entity = 'World'
