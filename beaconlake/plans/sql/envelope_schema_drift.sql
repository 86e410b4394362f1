WITH RECURSIVE members AS (
    SELECT topic_partition, topic_offset, appended_at, NULL::VARCHAR AS json_path, envelope AS member
    FROM envelopes
    UNION ALL
    SELECT topic_partition, topic_offset, appended_at, concat_ws('.', json_path, child.key), child.value
    FROM members, json_each(member) AS child
    WHERE json_type(member) = 'OBJECT'
)
SELECT json_path,
    CASE
        WHEN json_type(member) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(member))
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT (topic_partition, topic_offset)) AS record_count,
    min(appended_at) AS first_seen_at, max(appended_at) AS last_seen_at
FROM members
WHERE json_path IS NOT NULL
GROUP BY ALL
