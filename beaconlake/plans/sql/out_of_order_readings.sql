SELECT device_id, count(*) AS reading_count, count(*) FILTER (event_timestamp < newest) AS out_of_order_count,
    max(date_diff('microsecond', event_timestamp, newest)) // 1000 AS max_behind_ms
FROM (
    SELECT *, max(event_timestamp) OVER (PARTITION BY device_id ORDER BY ingested_at, id) AS newest
    FROM timed_rows
    WHERE ingested_at IS NOT NULL
)
GROUP BY device_id
