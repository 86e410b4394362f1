WITH replica AS (
    SELECT * FROM changes
    WHERE changed_at < TIMESTAMP '2026-03-29'
    QUALIFY place = max(place) OVER (PARTITION BY id) AND cdc_operation <> 'd'
)
SELECT id, 'different' AS finding,
    list_filter([
        if(copied.device_id IS DISTINCT FROM replica.device_id, 'device_id', NULL),
        if(copied.latitude IS DISTINCT FROM replica.latitude, 'latitude', NULL),
        if(copied.longitude IS DISTINCT FROM replica.longitude, 'longitude', NULL),
        if(copied.event_timestamp IS DISTINCT FROM replica.event_timestamp, 'event_timestamp', NULL),
        if(copied.ingested_at IS DISTINCT FROM replica.ingested_at, 'ingested_at', NULL)
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM iot_events AS copied
JOIN replica USING (id)
WHERE len(differing_columns) > 0
UNION ALL SELECT id, 'missing_in_replica', [] FROM iot_events ANTI JOIN replica USING (id)
UNION ALL SELECT id, 'extra_in_replica', [] FROM replica ANTI JOIN iot_events USING (id)
