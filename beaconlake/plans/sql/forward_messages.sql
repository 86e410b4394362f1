-- Leaves out msg_value, whose spelling is free.
SELECT 'iot-events' AS topic, device_id, if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude, sent_at
FROM device_messages
