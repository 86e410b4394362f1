-- Leaves out id and ingested_at, which are assigned on landing.
SELECT topic_partition, topic_offset, device_id, latitude, longitude, event_timestamp
FROM messages
