-- uses: annual_pairs
SELECT entity, own.year, count(*) AS pair_count,
    CASE WHEN min(p.anomaly) < max(p.anomaly) AND min(p.level) < max(p.level)
        THEN corr(p.level, p.anomaly) END AS correlation,
    CASE WHEN min(p.anomaly) < max(p.anomaly) THEN regr_slope(p.level, p.anomaly) END
        AS mm_per_degree
FROM annual_pairs own JOIN annual_pairs p USING (entity)
WHERE own.year - p.year BETWEEN 0 AND 29
GROUP BY 1, 2
HAVING pair_count >= 20
