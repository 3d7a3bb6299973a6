-- uses: missing_tokens
WITH RECURSIVE pooled AS (
    SELECT entity, code FROM stg_temperature
    UNION SELECT entity, code FROM stg_sea_level
    UNION SELECT entity, code FROM temperature_extract
    UNION SELECT entity, code FROM sea_level_extract
), named AS (
    SELECT * FROM pooled WHERE entity NOT IN (SELECT token FROM missing_tokens)
), links AS (
    SELECT a.entity AS source, b.entity AS target
    FROM named a JOIN named b USING (code)
    WHERE code NOT IN (SELECT token FROM missing_tokens)
), reached (entity, member) AS (
    SELECT entity, entity FROM named
    UNION
    SELECT entity, target FROM reached JOIN links ON source = member
)
SELECT entity, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY entity
