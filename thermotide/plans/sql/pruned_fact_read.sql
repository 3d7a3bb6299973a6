-- uses: both_marts
SELECT * FROM both_marts
WHERE year BETWEEN 1990 AND 2020
    AND entity IN ('World', 'Northern Hemisphere', 'Southern Hemisphere')
