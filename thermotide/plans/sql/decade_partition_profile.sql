-- uses: both_marts
WITH buckets AS (
    SELECT dataset, unnest([-1] || range(1850, 2100, 10)) AS year_bucket
    FROM (VALUES ('temperature'), ('sea_level')) datasets (dataset)
), placed AS (
    SELECT *, if(year BETWEEN 1850 AND 2099, year // 10 * 10, -1) AS year_bucket FROM both_marts
)
SELECT dataset, year_bucket, count(year) AS row_count, count(DISTINCT entity) AS entity_count,
    min(year) AS first_year, max(year) AS last_year
FROM buckets LEFT JOIN placed USING (dataset, year_bucket)
GROUP BY ALL
