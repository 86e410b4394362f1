WITH paused AS (
    SELECT *,
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY device_id ORDER BY event_timestamp)
            + INTERVAL 300 SECOND AS after_pause
    FROM messages
    WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS message_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS run FROM paused)
GROUP BY device_id, run
