-- uses: cell_meanings
SELECT
    coalesce((SELECT cell FROM cell_meanings WHERE cell = x.entity), 'nan') AS entity,
    coalesce((SELECT cell FROM cell_meanings WHERE cell = x.code), 'nan') AS code,
    (SELECT as_year FROM cell_meanings WHERE cell = x.year) AS year,
    (SELECT as_number FROM cell_meanings WHERE cell = x.near_surface_temperature_anomaly)
        AS global_temperature_anomaly
FROM temperature_extract x
