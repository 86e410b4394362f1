SELECT id, device_id, latitude, longitude, event_timestamp, ingested_at, changed_at
FROM changes
QUALIFY place = max(place) OVER (PARTITION BY id) AND cdc_operation <> 'd'
