SELECT topic_partition, topic_offset, event_id,
    list_filter([
        if(before_device_id IS DISTINCT FROM device_id, 'device_id', NULL),
        if(before_latitude IS DISTINCT FROM latitude, 'latitude', NULL),
        if(before_longitude IS DISTINCT FROM longitude, 'longitude', NULL),
        if(before_event_timestamp IS DISTINCT FROM event_timestamp, 'event_timestamp', NULL),
        if(before_ingested_at IS DISTINCT FROM ingested_at, 'ingested_at', NULL)
    ], lambda name: name IS NOT NULL) AS changed_columns,
    before_device_id IS DISTINCT FROM device_id
        OR before_event_timestamp::DATE IS DISTINCT FROM event_timestamp::DATE AS moves_gold_row
FROM envelopes
WHERE cdc_operation = 'u' AND has_after AND json_type(envelope, '$.before') = 'OBJECT'
