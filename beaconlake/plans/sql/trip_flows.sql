WITH trips AS (
    SELECT device_id,
        floor(128 * first(latitude ORDER BY event_timestamp, id))::INT AS origin_y,
        floor(128 * first(longitude ORDER BY event_timestamp, id))::INT AS origin_x,
        floor(128 * last(latitude ORDER BY event_timestamp, id))::INT AS destination_y,
        floor(128 * last(longitude ORDER BY event_timestamp, id))::INT AS destination_x,
        date_diff('microsecond', min(event_timestamp), max(event_timestamp)) / 1e6 AS duration
    FROM (
        SELECT *, count(*) FILTER (leg_seconds > 300) OVER (PARTITION BY device_id ORDER BY event_timestamp, id) AS run
        FROM legs
    )
    GROUP BY device_id, run
)
SELECT origin_y, origin_x, destination_y, destination_x, count(*) AS trip_count,
    count(DISTINCT device_id) AS device_count, avg(duration) AS avg_duration_seconds
FROM trips
WHERE origin_y <> destination_y OR origin_x <> destination_x
GROUP BY ALL
