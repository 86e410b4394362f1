WITH positions AS (
    SELECT *, date_trunc('minute', event_timestamp) AS minute_at
    FROM fixes
    QUALIFY row_number() OVER (PARTITION BY device_id, minute_at ORDER BY event_timestamp DESC, id DESC) = 1
)
SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS minutes_together,
    min(minute_at) AS first_minute, max(minute_at) AS last_minute
FROM positions AS a
JOIN positions AS b USING (minute_at)
WHERE a.device_id < b.device_id AND 2 * 6371000 * asin(sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
)) <= 50
GROUP BY ALL
