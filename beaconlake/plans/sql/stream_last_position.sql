SELECT device_id, event_timestamp AS last_seen, latitude, longitude,
    count(*) OVER (PARTITION BY device_id) AS reading_count,
    event_timestamp < TIMESTAMP '2026-03-31' - INTERVAL 72 HOUR AS is_silent
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_timestamp DESC, topic_partition DESC, topic_offset DESC
) = 1
