SELECT event_date,
    CASE WHEN json_type(envelope, '$.after.firmware') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN envelope ->> '$.after.firmware' END AS firmware,
    count(DISTINCT device_id) AS device_count, count(*) AS reading_count,
    100 * count(*) FILTER (NOT is_delayed) / count(*) AS on_time_pct
FROM readings
GROUP BY ALL
