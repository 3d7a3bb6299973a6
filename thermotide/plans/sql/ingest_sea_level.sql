-- uses: cell_meanings
SELECT
    coalesce((SELECT cell FROM cell_meanings WHERE cell = x.entity), 'nan') AS entity,
    coalesce((SELECT cell FROM cell_meanings WHERE cell = x.code), 'nan') AS code,
    (SELECT as_day FROM cell_meanings WHERE cell = x.day) AS day,
    (SELECT as_number FROM cell_meanings WHERE cell = x.sea_level_church_and_white_2011)
        AS sea_level_church_and_white_2011,
    (SELECT as_number FROM cell_meanings WHERE cell = x.sea_level_uhslc) AS sea_level_uhslc,
    (SELECT as_number FROM cell_meanings WHERE cell = x.sea_level_average) AS sea_level_change
FROM sea_level_extract x
