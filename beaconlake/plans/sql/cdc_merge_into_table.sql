WITH deciding AS (
    SELECT * FROM changes WHERE changed_at >= TIMESTAMP '2026-03-29' QUALIFY place = max(place) OVER (PARTITION BY id)
)
SELECT id, device_id, latitude, longitude, event_timestamp, ingested_at, 'unchanged' AS merge_action
FROM iot_events
ANTI JOIN deciding USING (id)
UNION ALL
SELECT id, device_id, latitude, longitude, event_timestamp, ingested_at,
    if(id IN (SELECT id FROM iot_events), 'updated', 'inserted')
FROM deciding
WHERE cdc_operation <> 'd'
