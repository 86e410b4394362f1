SELECT device_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, count(*) AS reading_count,
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude, avg(lag_seconds) AS avg_lag_seconds,
    count(*) FILTER (is_delayed) AS delayed_readings
FROM readings
GROUP BY ALL
