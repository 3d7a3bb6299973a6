-- Every record of every landed file as a list of cells. Record 0 is the header.
WITH files AS (
    SELECT file_id, list_filter(
        list_transform(
            regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''),
                '(("([^"]|"")*"?)?[^,\n]*(,("([^"]|"")*"?)?[^,\n]*)*)\n?', 1),
            lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line <> '') AS records
    FROM landed_files
), records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no,
        regexp_extract_all(',' || unnest(records), ',(("([^"]|"")*"?)?[^,]*)', 1) AS written
    FROM files
)
SELECT file_id, record_no,
    list_transform(written, lambda cell: if(
        cell LIKE '"%',
        replace(regexp_extract(cell, '^"(([^"]|"")*)', 1), '""', '"')
            || regexp_replace(cell, '^"([^"]|"")*"?', ''),
        cell)) AS cells,
    regexp_full_match(written[-1], '"([^"]|"")*') AS has_open_quote
FROM records
