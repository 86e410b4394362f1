SELECT device_id, first(id ORDER BY event_timestamp, id) AS first_id, min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at, count(*) AS reading_count, max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT *, count(*) FILTER (NOT is_delayed) OVER (PARTITION BY device_id ORDER BY event_timestamp, id) AS run
    FROM timed_rows
    WHERE ingested_at IS NOT NULL
)
WHERE is_delayed
GROUP BY device_id, run
HAVING reading_count >= 3
