SELECT time_bucket(INTERVAL 30 SECOND, ingested_at) + step * INTERVAL 30 SECOND AS window_end,
    count(*) AS live_count, count(DISTINCT device_id) AS active_devices
FROM readings, generate_series(1, 10) AS steps (step)
WHERE ingested_at IS NOT NULL
GROUP BY ALL
