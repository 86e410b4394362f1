SELECT device_id, first(id ORDER BY event_timestamp, id) AS first_id,
    first(latitude ORDER BY event_timestamp, id) AS latitude,
    first(longitude ORDER BY event_timestamp, id) AS longitude,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS fix_count
FROM (
    SELECT *,
        count(*) FILTER (leg_metres > 25 OR leg_seconds > 120)
            OVER (PARTITION BY device_id ORDER BY event_timestamp, id) AS run
    FROM legs
)
GROUP BY device_id, run
HAVING ended_at >= started_at + INTERVAL 300 SECOND
