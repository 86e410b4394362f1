WITH placed AS (
    SELECT *, floor(latitude) AS y, floor(longitude) AS x
    FROM iot_events
    WHERE abs(latitude) <= 180 AND abs(longitude) <= 180
),
squares AS (SELECT y, x, count(*) AS readings FROM placed GROUP BY ALL)
SELECT id, device_id, event_timestamp, longitude AS repaired_latitude, latitude AS repaired_longitude
FROM placed
JOIN squares AS own USING (y, x)
JOIN squares AS mirrored ON mirrored.y = placed.x AND mirrored.x = placed.y
WHERE mirrored.readings >= 10 * own.readings AND abs(longitude) <= 90
