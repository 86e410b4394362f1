WITH kept AS (
    SELECT selection_id, device_days.*
    FROM dashboard_selections
    JOIN device_days
        ON (device_ids IS NULL OR list_contains(device_ids, device_id))
        AND event_date BETWEEN start_date AND coalesce(end_date, start_date)
),
devices AS (
    SELECT selection_id, device_id AS item, sum(reading_count) AS readings, sum(reading_count - on_time) AS delayed,
        avg(mean_latitude) AS lat, avg(mean_longitude) AS lon,
        round(sum(lag_hundredths) / count(lag_hundredths)) / 100 AS avg_lag_s,
        round(1000 * sum(on_time) / sum(reading_count)) / 10 AS on_time_pct, max(last_at) AS last_seen
    FROM kept
    GROUP BY selection_id, device_id
)
SELECT selection_id, panel, item, readings::BIGINT AS readings, lat, lon, avg_lag_s, on_time_pct, last_seen
FROM (
    SELECT selection_id, 'reading_trend' AS panel, event_date::VARCHAR AS item, sum(reading_count) AS readings
    FROM kept
    GROUP BY selection_id, event_date
    UNION ALL BY NAME
    SELECT selection_id, 'quality_breakdown' AS panel, unnest(['On-Time', 'Delayed', 'Invalid Location']) AS item,
        unnest([sum(on_time), sum(reading_count - on_time), 0]) AS readings
    FROM kept
    GROUP BY selection_id
    UNION ALL BY NAME
    SELECT selection_id, 'device_positions' AS panel, item, readings, lat, lon FROM devices
    UNION ALL BY NAME
    SELECT selection_id, 'device_summary' AS panel, item, readings, avg_lag_s, on_time_pct, last_seen FROM devices
    UNION ALL BY NAME
    SELECT selection_id, 'worst_offenders' AS panel, item, delayed AS readings, on_time_pct
    FROM devices
    WHERE delayed > 0
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY delayed DESC, item) <= 10
)
