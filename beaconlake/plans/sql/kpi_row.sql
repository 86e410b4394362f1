SELECT count(DISTINCT device_id) AS total_devices, sum(reading_count)::BIGINT AS total_readings,
    round(sum(lag_hundredths) / count(lag_hundredths)) / 100 AS avg_lag_seconds,
    round(10000 * sum(on_time) / sum(reading_count)) / 100 AS on_time_pct
FROM device_days
