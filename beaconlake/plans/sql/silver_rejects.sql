SELECT topic_partition, topic_offset,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN content IS NULL THEN 'unreadable'
        WHEN NOT has_after AND cdc_operation = 'd' THEN 'delete'
        WHEN NOT has_after THEN 'no_after'
        WHEN device_id IS NULL THEN 'missing_device'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_location'
        WHEN event_timestamp IS NULL THEN 'missing_time'
    END AS reason,
    coalesce(event_id, before_id) AS event_id
FROM envelopes
WHERE reason IS NOT NULL
