SELECT id, cdc_operation, source_captured_at, count(*) AS deliveries,
    min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at,
    first(topic_partition ORDER BY place) AS first_partition, first(topic_offset ORDER BY place) AS first_offset
FROM changes
GROUP BY id, cdc_operation, source_captured_at
HAVING deliveries > 1
