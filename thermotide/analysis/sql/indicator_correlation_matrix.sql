-- uses: annual_values, fact_indicators
WITH series AS (
    SELECT * FROM annual_values
    UNION ALL
    SELECT indicator_name, entity, year, annual_value FROM fact_indicators
    WHERE indicator_name NOT IN ('temperature', 'sea_level')
)
SELECT entity, a.dataset AS series_a, b.dataset AS series_b, count(*) AS year_count,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM series a JOIN series b USING (entity, year)
WHERE a.dataset < b.dataset
GROUP BY 1, 2, 3
HAVING year_count >= 10
