SELECT device_id, first(id ORDER BY event_timestamp, id) AS first_id,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS fix_count,
    coalesce(sum(leg_metres) FILTER (leg_seconds <= 300 AND leg_metres <= 70 * leg_seconds), 0) AS distance_m,
    first(latitude ORDER BY event_timestamp, id) AS origin_latitude,
    first(longitude ORDER BY event_timestamp, id) AS origin_longitude,
    last(latitude ORDER BY event_timestamp, id) AS destination_latitude,
    last(longitude ORDER BY event_timestamp, id) AS destination_longitude
FROM (
    SELECT *, count(*) FILTER (leg_seconds > 300) OVER (PARTITION BY device_id ORDER BY event_timestamp, id) AS run
    FROM legs
)
GROUP BY device_id, run
