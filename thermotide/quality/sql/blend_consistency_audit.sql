SELECT entity, day, sea_level_change,
    (sea_level_church_and_white_2011 + sea_level_uhslc) / 2 AS expected,
    sea_level_change - expected AS difference
FROM stg_sea_level
WHERE isfinite(sea_level_church_and_white_2011) AND isfinite(sea_level_uhslc)
    AND isfinite(sea_level_change) AND abs(difference) > 0.1
