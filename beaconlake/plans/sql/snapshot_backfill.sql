-- Leaves out source_captured_at and cdc_processed_at, which are the time of the load.
SELECT id AS event_id, device_id, latitude, longitude, event_timestamp, ingested_at, 'r' AS cdc_operation,
    lag_seconds AS ingestion_lag_seconds, if(is_delayed, 'delayed', 'on_time') AS data_quality_severity
FROM timed_rows
WHERE isfinite(latitude) AND isfinite(longitude)
