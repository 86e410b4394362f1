WITH live AS (
    SELECT selection_id, count(device_id) AS live_count
    FROM dashboard_selections
    LEFT JOIN readings
        ON (device_ids IS NULL OR list_contains(device_ids, device_id)) AND ingested_at >= as_of - INTERVAL 5 MINUTE
    GROUP BY selection_id
)
SELECT selection_id, count(DISTINCT device_id) AS total_devices, sum(reading_count)::BIGINT AS total_readings,
    round(sum(lag_hundredths) / count(lag_hundredths)) / 100 AS avg_lag_seconds,
    round(10000 * sum(on_time) / sum(reading_count)) / 100 AS on_time_pct, live_count
FROM dashboard_selections
JOIN live USING (selection_id)
LEFT JOIN device_days
    ON (device_ids IS NULL OR list_contains(device_ids, device_id))
    AND event_date BETWEEN start_date AND coalesce(end_date, start_date)
GROUP BY selection_id, live_count
