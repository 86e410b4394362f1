SELECT topic, topic_partition, count(*) AS record_count, min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
    last_offset - first_offset + 1 - record_count AS missing_offsets, coalesce(max(gap), 0) AS largest_gap
FROM (
    SELECT topic, topic_partition, topic_offset,
        topic_offset - lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) - 1 AS gap
    FROM json_objects
)
GROUP BY topic, topic_partition
