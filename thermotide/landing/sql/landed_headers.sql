-- uses: landed_cells
SELECT f.file_id, dataset, object_key, landed_at, coalesce(cells, []) AS header,
    has_open_quote AS header_never_closes,
    if(dataset = 'temperature',
        ['entity', 'code', 'year', 'near_surface_temperature_anomaly'],
        ['entity', 'code', 'day', 'sea_level_church_and_white_2011', 'sea_level_uhslc',
         'sea_level_average']) AS required
FROM landed_files f LEFT JOIN landed_cells c ON c.file_id = f.file_id AND record_no = 0
WHERE dataset IN ('temperature', 'sea_level')
