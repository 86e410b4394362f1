SELECT topic_partition, topic_offset, event_id, device_id, latitude, longitude, event_timestamp, ingested_at,
    cdc_operation, source_captured_at, cdc_processed_at
FROM envelopes
WHERE has_after
