-- uses: annual_pairs
WITH compared AS (
    SELECT entity, a.year, sign(a.anomaly - b.anomaly) AS dx, sign(a.level - b.level) AS dy
    FROM annual_pairs a JOIN annual_pairs b USING (entity)
), years AS (
    -- The sum of a value's signs is its mean rank, up to scale and shift.
    SELECT entity, sum(dx) AS x, sum(dy) AS y,
        sum(dx * dy) AS agreeing, sum(abs(dx)) AS untied_x, sum(abs(dy)) AS untied_y
    FROM compared
    GROUP BY entity, year
)
SELECT entity, count(*) AS pair_count,
    CASE WHEN sum(untied_x) * sum(untied_y) > 0 THEN corr(x, y) END AS spearman,
    sum(agreeing) / sqrt(nullif(sum(untied_x) * sum(untied_y), 0)) AS kendall
FROM years
GROUP BY entity
HAVING pair_count >= 3
