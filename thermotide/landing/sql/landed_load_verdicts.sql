-- uses: landed_records
SELECT file_id, h.dataset,
    CASE WHEN len(header) = 0 THEN 'no_header'
        WHEN NOT list_has_all(header, required) THEN 'missing_columns'
        WHEN bool_or(header_never_closes OR reason = 'malformed') THEN 'malformed'
        WHEN bool_or(reason = 'bad_time') THEN 'bad_time'
        ELSE 'accepted' END AS verdict,
    CASE WHEN verdict = 'accepted' THEN count(record_no) END AS record_count
FROM landed_headers h LEFT JOIN landed_records USING (file_id)
GROUP BY file_id, h.dataset, header, required
