SELECT selection_id,
    row_number() OVER (
        PARTITION BY selection_id
        ORDER BY event_timestamp DESC, event_id DESC, cdc_processed_at DESC, topic_partition DESC, topic_offset DESC
    )::INT AS list_position,
    event_id, device_id, event_timestamp, latitude, longitude, cdc_operation
FROM dashboard_selections
JOIN readings
    ON (device_ids IS NULL OR list_contains(device_ids, device_id))
    AND event_date BETWEEN start_date AND coalesce(end_date, start_date)
QUALIFY list_position <= 300
