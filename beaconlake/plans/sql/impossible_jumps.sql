SELECT id, device_id, event_timestamp, previous.id AS previous_id, leg_metres AS distance_m,
    leg_seconds AS elapsed_seconds
FROM legs
WHERE leg_metres > 100 AND leg_metres > 70 * leg_seconds
