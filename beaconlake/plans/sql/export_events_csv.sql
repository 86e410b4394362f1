SELECT device_id, date_trunc('millisecond', event_timestamp) AS event_timestamp, latitude, longitude,
    lag_seconds AS ingestion_lag_seconds, if(is_delayed, '🟡 Delayed', '🟢 On-time') AS status, cdc_operation
FROM readings
