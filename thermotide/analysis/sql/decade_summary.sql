-- uses: annual_values
WITH decades AS (
    SELECT dataset, entity, (floor(year / 10) * 10)::BIGINT AS decade, count(*) AS year_count,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM annual_values
    GROUP BY ALL
)
SELECT d.*, d.mean_value - before.mean_value AS mean_change
FROM decades d LEFT JOIN decades before
    ON before.dataset = d.dataset AND before.entity = d.entity AND before.decade = d.decade - 10
