-- uses: annual_anomalies
WITH rates AS (
    SELECT entity, count(*) AS year_count,
        round((10 * regr_slope(anomaly, year))::DECIMAL(18, 12), 6)::DOUBLE AS degrees_per_decade
    FROM annual_anomalies
    WHERE year BETWEEN 1993 AND 2020
    GROUP BY entity
    HAVING year_count >= 20
)
SELECT *, rank() OVER (ORDER BY degrees_per_decade DESC) AS warming_rank,
    degrees_per_decade - (SELECT degrees_per_decade FROM rates WHERE entity = 'World')
        AS excess_over_world
FROM rates
