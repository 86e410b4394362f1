SELECT row_number() OVER (
        ORDER BY event_timestamp DESC, event_id DESC, cdc_processed_at DESC, topic_partition DESC, topic_offset DESC
    )::INT AS list_position,
    device_id, event_timestamp, latitude, longitude, lag_seconds AS ingestion_lag_seconds,
    if(is_delayed, '🟡 Delayed', '🟢 On-time') AS status, cdc_operation
FROM readings
QUALIFY list_position <= 300
