SELECT topic_partition, sum(records)::BIGINT AS record_count, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
    count(msg_key) AS key_count,
    first(msg_key ORDER BY records DESC, msg_key) FILTER (msg_key IS NOT NULL) AS busiest_key,
    100 * max(records) FILTER (msg_key IS NOT NULL) / sum(records) AS busiest_key_pct
FROM (SELECT topic_partition, msg_key, count(*) AS records, sum(strlen(msg_value)) AS bytes FROM cdc_topic GROUP BY ALL)
GROUP BY topic_partition
