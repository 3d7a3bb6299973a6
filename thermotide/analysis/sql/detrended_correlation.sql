-- uses: annual_pairs
WITH derived AS (
    SELECT p.entity,
        p.anomaly - regr_intercept(p.anomaly, p.year) OVER own
            - regr_slope(p.anomaly, p.year) OVER own * p.year AS x,
        p.level - regr_intercept(p.level, p.year) OVER own
            - regr_slope(p.level, p.year) OVER own * p.year AS y,
        p.anomaly - before.anomaly AS dx,
        p.level - before.level AS dy
    FROM annual_pairs p
    LEFT JOIN annual_pairs before ON before.entity = p.entity AND before.year = p.year - 1
    WINDOW own AS (PARTITION BY p.entity)
    QUALIFY count(*) OVER own >= 10
)
SELECT entity, count(*) AS pair_count,
    CASE WHEN stddev_pop(x) >= 1e-6 AND stddev_pop(y) >= 1e-6 THEN corr(x, y) END
        AS residual_correlation,
    count(dx) AS step_count,
    CASE WHEN step_count >= 3 AND stddev_pop(dx) >= 1e-6 AND stddev_pop(dy) >= 1e-6
        THEN corr(dx, dy) END AS step_correlation
FROM derived
GROUP BY entity
