-- uses: last_good_versions
SELECT file_id, record_no, dataset,
    coalesce(c1.cell, 'nan') AS entity,
    coalesce(c2.cell, 'nan') AS code,
    if(dataset = 'temperature', c3.as_year, NULL) AS year,
    if(dataset = 'sea_level', c3.as_day, NULL) AS day,
    if(dataset = 'temperature', c4.as_number, NULL) AS global_temperature_anomaly,
    if(dataset = 'sea_level', c4.as_number, NULL) AS sea_level_church_and_white_2011,
    c5.as_number AS sea_level_uhslc,
    c6.as_number AS sea_level_change
FROM landed_records
JOIN last_good_versions USING (file_id, dataset)
LEFT JOIN cell_meanings c1 ON c1.cell = picked[1]
LEFT JOIN cell_meanings c2 ON c2.cell = picked[2]
LEFT JOIN cell_meanings c3 ON c3.cell = picked[3]
LEFT JOIN cell_meanings c4 ON c4.cell = picked[4]
LEFT JOIN cell_meanings c5 ON c5.cell = picked[5]
LEFT JOIN cell_meanings c6 ON c6.cell = picked[6]
