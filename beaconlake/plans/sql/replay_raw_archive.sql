-- Leaves out id and ingested_at, which are assigned by the replay.
SELECT device_id, event_timestamp, latitude, longitude, topic_partition, topic_offset
FROM messages
ANTI JOIN (
    SELECT device_id, event_timestamp FROM iot_events
    UNION SELECT device_id, event_timestamp FROM envelopes
    UNION SELECT before_device_id, before_event_timestamp FROM envelopes
) USING (device_id, event_timestamp)
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, event_timestamp ORDER BY appended_at, topic_partition, topic_offset
) = 1
