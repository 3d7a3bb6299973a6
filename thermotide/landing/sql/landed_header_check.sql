-- uses: landed_headers
SELECT file_id, len(header) AS column_count,
    coalesce(array_to_string(list_filter(required, lambda name: name NOT IN header), '|'), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(header, lambda name: name NOT IN required), '|'), '')
        AS extra_columns,
    list_has_all(header, required) AS header_ok
FROM landed_headers
