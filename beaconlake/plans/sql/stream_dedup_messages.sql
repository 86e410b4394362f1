SELECT DISTINCT device_id, event_timestamp, latitude, longitude
FROM messages
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
