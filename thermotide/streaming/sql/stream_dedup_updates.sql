SELECT DISTINCT * FROM sea_level_updates
