-- Leaves out record_content, whose spelling is free.
SELECT topic_partition, topic_offset, msg_key, cdc_operation, event_id, has_after
FROM envelopes
WHERE content IS NOT NULL
