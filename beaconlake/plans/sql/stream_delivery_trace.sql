SELECT sent.topic_partition, sent.topic_offset, sent.device_id, sent.event_timestamp,
    count(inserted.appended_at) > 0 AS delivered,
    min(date_diff('microsecond', sent.appended_at, inserted.appended_at)) // 1000 AS transit_ms
FROM messages AS sent
LEFT JOIN (SELECT * FROM envelopes WHERE cdc_operation = 'c') AS inserted
    ON inserted.device_id = sent.device_id AND inserted.event_timestamp = sent.event_timestamp
    AND inserted.appended_at BETWEEN sent.appended_at AND sent.appended_at + INTERVAL 1 HOUR
WHERE sent.device_id IS NOT NULL AND sent.event_timestamp IS NOT NULL
GROUP BY ALL
