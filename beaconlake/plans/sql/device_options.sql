SELECT device_id, row_number() OVER (ORDER BY device_id) AS list_position
FROM readings
GROUP BY device_id
