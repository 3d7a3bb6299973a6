WITH updates (dataset, update_id, published, received, is_keyless, value) AS (
    SELECT 'temperature', update_id, epoch_us(published_at), epoch_us(received_at),
        entity IS NULL OR year IS NULL, global_temperature_anomaly
    FROM temperature_updates
    UNION
    SELECT 'sea_level', update_id, epoch_us(published_at), epoch_us(received_at),
        entity IS NULL OR day IS NULL, sea_level_change
    FROM sea_level_updates
)
SELECT dataset, make_timestamp(published)::DATE AS published_day, count(*) AS update_count,
    count(*) FILTER (is_keyless) AS keyless_count,
    count(*) FILTER (value IS NULL OR isnan(value)) AS blank_count,
    count(*) FILTER (received - published > 3600e6) AS late_count,
    floor(max(received - published) / 1e6)::BIGINT AS max_lag_seconds
FROM updates
GROUP BY ALL
