-- Leaves out the numbers and sizes of files.
SELECT appended_at::DATE AS append_date, count(*) AS record_count,
    count(*) FILTER (
        device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL
    ) AS reading_count,
    count(DISTINCT device_id) AS device_count
FROM envelopes
WHERE content IS NOT NULL
GROUP BY append_date
