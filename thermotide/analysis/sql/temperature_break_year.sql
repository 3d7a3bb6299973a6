-- uses: annual_anomalies
WITH differences AS (
    SELECT a.entity, year, a.anomaly - world.anomaly AS d
    FROM annual_anomalies a JOIN annual_anomalies world USING (year)
    WHERE world.entity = 'World' AND a.entity <> 'World'
), splits AS (
    SELECT entity, year, count(*) OVER (PARTITION BY entity) AS year_count,
        avg(d) OVER later - avg(d) OVER earlier AS shift,
        var_pop(d) OVER earlier * count(*) OVER earlier
            + var_pop(d) OVER later * count(*) OVER later AS cost
    FROM differences
    WINDOW
        earlier AS (PARTITION BY entity ORDER BY year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY entity ORDER BY year DESC)
    QUALIFY count(*) OVER earlier >= 10 AND count(*) OVER later >= 10
), best AS (
    SELECT * FROM splits QUALIFY cost <= min(cost) OVER (PARTITION BY entity) + 1e-9
)
SELECT entity, year_count, min(year) AS break_year, arg_min(shift, year) AS shift
FROM best
GROUP BY entity, year_count
