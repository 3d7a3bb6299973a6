-- The records of files with a complete header, with their required cells and their fault, if any.
-- uses: landed_headers, cell_meanings
WITH bound AS (
    SELECT *, list_transform(required, lambda name: cells[list_position(header, name)]) AS picked
    FROM landed_headers JOIN landed_cells USING (file_id)
    WHERE record_no > 0 AND list_has_all(header, required)
)
SELECT file_id, record_no, dataset, picked,
    CASE WHEN has_open_quote OR len(cells) > len(header) THEN 'malformed'
        WHEN dataset = 'temperature' AND as_number IS NOT NULL AND as_year IS NULL THEN 'bad_time'
        WHEN dataset = 'sea_level' AND cell IS NOT NULL AND as_day IS NULL THEN 'bad_time'
    END AS reason
FROM bound LEFT JOIN cell_meanings ON cell = picked[3]
