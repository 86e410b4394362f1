SELECT appended_at::DATE AS append_date,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN content IS NULL THEN 'unreadable'
        WHEN cdc_operation = 'r' THEN 'snapshot'
        WHEN cdc_operation = 'c' THEN 'insert'
        WHEN cdc_operation = 'u' THEN 'update'
        WHEN cdc_operation = 'd' THEN 'delete'
        ELSE 'other'
    END AS operation,
    count(*) AS record_count, count(DISTINCT coalesce(event_id, before_id)) AS id_count,
    count(event_date) AS silver_count
FROM envelopes
LEFT JOIN (SELECT topic_partition, topic_offset, event_date FROM readings) USING (topic_partition, topic_offset)
GROUP BY append_date, operation
