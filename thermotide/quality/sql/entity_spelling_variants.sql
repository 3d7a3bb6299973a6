WITH spellings AS (
    SELECT entity, count(*) AS row_count,
        regexp_replace(trim(lower(nfc_normalize(entity)), ' '), ' +', ' ', 'g') AS plain
    FROM (SELECT entity FROM stg_temperature UNION ALL SELECT entity FROM stg_sea_level)
    WHERE entity <> 'nan'
    GROUP BY entity
)
SELECT entity,
    first(entity) OVER (PARTITION BY plain ORDER BY row_count DESC, entity) AS preferred_entity,
    row_count
FROM spellings
QUALIFY count(*) OVER (PARTITION BY plain) > 1
