-- Every distinct cell of both extracts and of the landed files, with what it means.
-- uses: missing_tokens, landed_cells
WITH cells AS (
    SELECT unnest([entity, code, year, near_surface_temperature_anomaly]) AS cell
    FROM temperature_extract
    UNION
    SELECT unnest([entity, code, day, sea_level_church_and_white_2011, sea_level_uhslc,
                   sea_level_average])
    FROM sea_level_extract
    UNION
    SELECT unnest(cells) FROM landed_cells
)
SELECT
    cell,
    CASE WHEN regexp_full_match(
        cell, '[ \t-\r]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[ \t-\r]*'
    ) THEN TRY_CAST(regexp_replace(cell, '[ \t-\r]', '', 'g') AS DOUBLE) END AS as_number,
    CASE WHEN as_number = trunc(as_number) THEN TRY_CAST(as_number AS BIGINT) END AS as_year,
    CASE WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') AND cell NOT LIKE '0000%'
        THEN TRY_CAST(cell AS DATE) END AS as_day
FROM cells
WHERE cell NOT IN (SELECT token FROM missing_tokens)
