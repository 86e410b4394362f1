SELECT device_id, lag(event_timestamp) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS gap_start,
    event_timestamp AS gap_end, date_diff('microsecond', gap_start, gap_end) // 1000000 AS gap_seconds
FROM timed_rows
QUALIFY gap_end > gap_start + INTERVAL 3600 SECOND
