-- uses: winning_temperature_updates, winning_sea_level_updates
SELECT t.entity, year, nullif(global_temperature_anomaly, 'NaN') AS temperature_anomaly,
    day AS last_day,
    coalesce(nullif(sea_level_change, 'NaN'), nullif(sea_level_church_and_white_2011, 'NaN'))
        AS level
FROM winning_temperature_updates t
JOIN winning_sea_level_updates s ON s.entity = t.entity AND year(day) = t.year
QUALIFY day = max(day) OVER (PARTITION BY t.entity, t.year)
