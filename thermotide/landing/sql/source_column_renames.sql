-- uses: landed_headers
WITH wanted AS (
    SELECT *, unnest(required) AS required_column, generate_subscripts(required, 1) AS place
    FROM landed_headers
    WHERE len(header) > 0
), found AS (
    SELECT file_id, required_column,
        list_filter(header, lambda name:
            strlen(name) = length(name) AND lower(trim(name, ' ')) = required_column)[1] AS spelled,
        CASE WHEN len(header) = len(required) AND header[place] NOT IN required
            THEN header[place] END AS placed
    FROM wanted
    WHERE required_column NOT IN header
)
SELECT file_id, required_column, coalesce(spelled, placed) AS found_name,
    CASE WHEN spelled IS NOT NULL THEN 'spelling' WHEN placed IS NOT NULL THEN 'position'
        ELSE 'unresolved' END AS method
FROM found
