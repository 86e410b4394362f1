SELECT topic_partition, topic_offset, appended_at, msg_value, appended_at::DATE AS archive_date
FROM raw_topic
