SELECT device_id, date_trunc('hour', ingested_at) AS hour_start, count(*) AS reading_count,
    count(*) FILTER (is_delayed) AS delayed_readings, max(lag_seconds) AS max_lag_seconds
FROM readings
WHERE ingested_at IS NOT NULL
GROUP BY ALL
HAVING reading_count >= 5 AND delayed_readings > reading_count / 2
