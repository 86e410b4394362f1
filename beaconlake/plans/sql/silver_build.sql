SELECT event_id, device_id, latitude, longitude, event_timestamp, ingested_at,
    cdc_operation, source_captured_at, cdc_processed_at,
    lag_seconds AS ingestion_lag_seconds, if(is_delayed, 'delayed', 'on_time') AS data_quality_severity
FROM readings
