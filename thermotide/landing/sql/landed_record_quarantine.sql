-- uses: landed_records
SELECT file_id, record_no, dataset, reason, if(reason = 'bad_time', picked[3], NULL) AS time_cell
FROM landed_records
WHERE reason IS NOT NULL
