SELECT id, device_id, latitude, longitude, event_timestamp, ingested_at, changed_at, cdc_operation
FROM changes
WHERE changed_at <= TIMESTAMP '2026-03-16'
QUALIFY place = max(place) OVER (PARTITION BY id) AND cdc_operation <> 'd'
