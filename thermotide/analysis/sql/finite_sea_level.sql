SELECT entity, day,
    if(isfinite(sea_level_change), sea_level_change, NULL) AS blend,
    if(isfinite(sea_level_church_and_white_2011), sea_level_church_and_white_2011, NULL) AS fallback
FROM stg_sea_level
WHERE day IS NOT NULL
