SELECT device_id, sum(reading_count)::BIGINT AS readings,
    round(sum(lag_hundredths) / count(lag_hundredths)) / 100 AS avg_lag_s,
    round(1000 * sum(on_time) / sum(reading_count)) / 10 AS on_time_pct, max(last_at) AS last_seen
FROM device_days
GROUP BY device_id
