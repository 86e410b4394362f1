WITH kept AS (SELECT * FROM fixes QUALIFY id = max(id) OVER (PARTITION BY device_id, event_timestamp)),
short_legs AS (
    SELECT *
    FROM (SELECT *, lead(kept) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS onward FROM kept)
    WHERE onward.event_timestamp <= event_timestamp + INTERVAL 300 SECOND
),
passed_minutes AS (
    SELECT *, date_trunc('minute', event_timestamp) + step * INTERVAL 1 MINUTE AS minute_at,
        date_diff('microsecond', event_timestamp, minute_at)
            / date_diff('microsecond', event_timestamp, onward.event_timestamp) AS progress
    FROM short_legs, generate_series(1, 5) AS steps (step)
    WHERE minute_at < onward.event_timestamp
)
SELECT device_id, event_timestamp AS minute_at, latitude, longitude, false AS is_interpolated
FROM kept
WHERE event_timestamp = date_trunc('minute', event_timestamp)
UNION ALL
SELECT device_id, minute_at, latitude + (onward.latitude - latitude) * progress,
    longitude + (onward.longitude - longitude) * progress, true
FROM passed_minutes
