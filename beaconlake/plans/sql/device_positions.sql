SELECT device_id, avg(mean_latitude) AS lat, avg(mean_longitude) AS lon, sum(reading_count)::BIGINT AS total_readings
FROM device_days
GROUP BY device_id
