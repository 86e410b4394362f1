SELECT device_id, event_date, count(*) AS fix_count, count(*) FILTER (counts) AS leg_count,
    coalesce(sum(leg_metres) FILTER (counts), 0) AS distance_m,
    max(leg_metres / leg_seconds) FILTER (counts) AS max_speed_mps
FROM (
    SELECT *,
        previous.event_date = event_date AND leg_seconds > 0 AND leg_seconds <= 300
            AND leg_metres / leg_seconds <= 70 AS counts
    FROM legs
)
GROUP BY device_id, event_date
