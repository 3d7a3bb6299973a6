WITH pairs AS (
    SELECT entity, sea_level_uhslc - sea_level_church_and_white_2011 AS difference
    FROM stg_sea_level
    WHERE abs(sea_level_uhslc) <= 1000 AND abs(sea_level_church_and_white_2011) <= 1000
)
SELECT entity, count(*) AS pair_count, avg(difference) AS mean_difference,
    median(difference) AS median_difference, sqrt(avg(difference * difference)) AS rms_difference
FROM pairs
GROUP BY entity
