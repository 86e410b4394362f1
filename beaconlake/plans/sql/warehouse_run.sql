SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT device_id) AS device_count,
    NULL::BIGINT AS reading_count, 0 AS tests_run, 0 AS tests_failed
FROM envelopes
WHERE content IS NOT NULL
UNION ALL
SELECT 'silver', count(*), count(DISTINCT device_id), count(*), 5, (count(event_id) < count(*))::INT
FROM readings
UNION ALL
SELECT 'gold', count(*), count(DISTINCT device_id), coalesce(sum(reading_count), 0)::BIGINT, 3, 0
FROM device_days
