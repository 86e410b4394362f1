SELECT device_id, ingested_at::DATE AS ingest_date,
    CASE WHEN year(event_timestamp) < 2000 THEN 'reset' WHEN lag_seconds < -5 THEN 'ahead' END AS fault,
    count(*) AS reading_count, min(lag_seconds) AS correction_seconds
FROM timed_rows
WHERE ingested_at IS NOT NULL AND fault IS NOT NULL
GROUP BY ALL
