-- uses: both_marts
WITH steps AS (
    SELECT *, lead(year) OVER (PARTITION BY dataset, entity ORDER BY year) - year - 1 AS absent
    FROM (SELECT DISTINCT dataset, entity, year FROM both_marts)
)
SELECT dataset, entity, min(year) AS first_year, max(year) AS last_year, count(*) AS year_count,
    count(*) FILTER (absent > 0) AS gap_count,
    coalesce(max(absent), 0) AS longest_gap,
    first(year + 1 ORDER BY absent DESC, year) FILTER (absent > 0) AS longest_gap_start
FROM steps
GROUP BY ALL
