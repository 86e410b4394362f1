WITH placed AS (
    SELECT *, 2 * 6371000 * asin(sqrt(
        pow(sin(radians(latitude - 47.25) / 2), 2)
        + cos(radians(47.25)) * cos(radians(latitude)) * pow(sin(radians(longitude - 19.75) / 2), 2)
    )) <= 500 AS inside
    FROM legs
)
SELECT device_id, first(id ORDER BY event_timestamp, id) AS first_id, min(event_timestamp) AS entered_at,
    max(event_timestamp) AS last_inside_at, count(*) AS fix_count, max(left_at) AS exited_at
FROM (
    SELECT *, count(*) FILTER (NOT inside OR leg_seconds > 600) OVER track AS run,
        CASE WHEN NOT lead(inside) OVER track AND lead(leg_seconds) OVER track <= 600
            THEN lead(event_timestamp) OVER track END AS left_at
    FROM placed
    WINDOW track AS (PARTITION BY device_id ORDER BY event_timestamp, id)
)
WHERE inside
GROUP BY device_id, run
