SELECT device_id, event_timestamp::DATE AS event_date, count(*) AS reading_count,
    count(*) FILTER (NOT is_delayed) AS on_time_readings, count(*) FILTER (is_delayed) AS delayed_readings,
    count(*) FILTER (is_delayed IS NULL) AS invalid_location_readings,
    round(10000 * on_time_readings / reading_count) / 100 AS on_time_pct
FROM envelopes
LEFT JOIN (SELECT topic_partition, topic_offset, is_delayed FROM readings) USING (topic_partition, topic_offset)
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY device_id, event_date
