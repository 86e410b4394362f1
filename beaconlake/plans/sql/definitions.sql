-- The terms that the statements share.
WITH json_objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT' THEN TRY_CAST(msg_value AS JSON) END AS parsed
    FROM (
        SELECT 'cdc_topic' AS topic, * FROM cdc_topic
        UNION ALL BY NAME
        SELECT 'raw_topic' AS topic, * FROM raw_topic
    )
),
-- Both topics. content is null unless the value is one JSON object without repeated names.
records AS NOT MATERIALIZED (
    SELECT * EXCLUDE (parsed),
        CASE WHEN (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(parsed)) THEN parsed END AS content
    FROM json_objects
),
envelope_spellings AS (
    SELECT *,
        CASE WHEN json_type(content, '$.payload') = 'OBJECT' THEN content -> '$.payload' ELSE content END AS envelope,
        envelope -> '$.op' AS text_cdc_operation,
        envelope ->> '$.source.ts_ms' AS millis_source_captured_at,
        envelope ->> '$.ts_ms' AS millis_cdc_processed_at,
        envelope ->> '$.after.id' AS whole_event_id,
        envelope -> '$.after.device_id' AS text_device_id,
        envelope ->> '$.after.latitude' AS real_latitude,
        envelope ->> '$.after.longitude' AS real_longitude,
        envelope ->> '$.after.event_timestamp' AS micros_event_timestamp,
        envelope ->> '$.after.ingested_at' AS micros_ingested_at,
        envelope ->> '$.before.id' AS whole_before_id,
        envelope -> '$.before.device_id' AS text_before_device_id,
        envelope ->> '$.before.latitude' AS real_before_latitude,
        envelope ->> '$.before.longitude' AS real_before_longitude,
        envelope ->> '$.before.event_timestamp' AS micros_before_event_timestamp,
        envelope ->> '$.before.ingested_at' AS micros_before_ingested_at
    FROM records
    WHERE topic = 'cdc_topic'
),
envelope_values AS (
    SELECT topic_partition, topic_offset, appended_at, msg_key, msg_value, content, envelope,
        coalesce(json_type(envelope, '$.after') = 'OBJECT', false) AS has_after,
        CASE WHEN json_type(COLUMNS('^text_(.*)')) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN COLUMNS('^text_(.*)') ->> '$' END AS "\1",
        CASE WHEN isfinite(TRY_CAST(COLUMNS('^real_(.*)') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('^real_(.*)') AS DOUBLE) END AS "\1",
        TRY_CAST(COLUMNS('^whole_(.*)') AS BIGINT) AS "\1",
        TRY(make_timestamp(TRY_CAST(COLUMNS('^micros_(.*)') AS BIGINT))) AS "time_\1",
        TRY(epoch_ms(TRY_CAST(COLUMNS('^millis_(.*)') AS BIGINT))) AS "time_\1"
    FROM (
        SELECT COLUMNS('^(?:topic_|appended_|msg_|content|envelope|text_).*'),
            nullif(regexp_extract(
                COLUMNS('^(?:real|whole|micros|millis)_.*'), '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'
            ), '') AS "\0"
        FROM envelope_spellings
    )
),
-- Every record of the change topic, with each field that can be read.
envelopes AS (
    SELECT COLUMNS(lambda name: NOT starts_with(name, 'time_')),
        CASE WHEN year(COLUMNS('^time_(.*)')) BETWEEN 1 AND 9999 THEN COLUMNS('^time_(.*)') END AS "\1"
    FROM envelope_values
),
-- The readable records of the raw topic.
messages AS (
    SELECT topic_partition, topic_offset, appended_at, coalesce(camel_case, snake_case) AS device_id,
        CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
        CASE WHEN year(sent_at) BETWEEN 1 AND 9999 THEN sent_at END AS event_timestamp
    FROM (
        SELECT topic_partition, topic_offset, appended_at,
            CASE WHEN json_type(COLUMNS('^text_(.*)')) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN COLUMNS('^text_(.*)') ->> '$' END AS "\1",
            TRY_CAST(regexp_extract(COLUMNS('^real_(.*)'), number_pattern) AS DOUBLE) AS "\1",
            coalesce(
                TRY(epoch_ms(TRY_CAST(regexp_extract(time_text, number_pattern) AS BIGINT))),
                TRY_CAST(iso.local AS TIMESTAMP)
                    - coalesce(TRY_CAST(iso.shift || ':00' AS INTERVAL), INTERVAL 0 HOUR) * if(iso.sign = '-', -1, 1)
            ) AS sent_at
        FROM (
            SELECT *, content -> '$.deviceId' AS text_camel_case, content -> '$.device_id' AS text_snake_case,
                content ->> '$.latitude' AS real_latitude, content ->> '$.longitude' AS real_longitude,
                content ->> '$.timestamp' AS time_text,
                '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$' AS number_pattern,
                regexp_extract(
                    time_text,
                    '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d:[0-5]\d))?$',
                    ['local', 'sign', 'shift']
                ) AS iso
            FROM records
            WHERE topic = 'raw_topic' AND content IS NOT NULL
        )
    )
),
-- The rows of Silver.
readings AS (
    SELECT *, event_timestamp::DATE AS event_date,
        date_diff('second', date_trunc('second', event_timestamp), date_trunc('second', ingested_at)) AS lag_seconds,
        coalesce(lag_seconds > 30, false) AS is_delayed
    FROM envelopes
    WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL
),
-- Readings per device and day. The mean lag is in hundredths of a second, so that it can be added up exactly.
device_days AS (
    SELECT device_id, event_date, count(*) AS reading_count, count(*) FILTER (NOT is_delayed) AS on_time,
        round(100 * sum(lag_seconds) / count(lag_seconds)) AS lag_hundredths, max(event_timestamp) AS last_at,
        round(sum(round(latitude * 1e6, 3)) / count(*)) / 1e6 AS mean_latitude,
        round(sum(round(longitude * 1e6, 3)) / count(*)) / 1e6 AS mean_longitude
    FROM readings
    GROUP BY ALL
),
-- The envelopes that say which row changed, how and when. place orders the changes of one id.
changes AS (
    SELECT *, if(cdc_operation = 'd', before_id, event_id) AS id, source_captured_at AS changed_at,
        (source_captured_at, topic_partition, topic_offset) AS place
    FROM envelopes
    WHERE cdc_operation IN ('c', 'u', 'r', 'd') AND id IS NOT NULL AND source_captured_at IS NOT NULL
),
-- The operational rows with a device and an event time.
timed_rows AS (
    SELECT *, event_timestamp::DATE AS event_date,
        date_diff('second', date_trunc('second', event_timestamp), date_trunc('second', ingested_at)) AS lag_seconds,
        coalesce(lag_seconds > 30, false) AS is_delayed
    FROM iot_events
    WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
),
fixes AS (
    SELECT * FROM timed_rows
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
),
-- Each fix with the way to it from its device's fix before.
legs AS (
    SELECT *, date_diff('microsecond', previous.event_timestamp, event_timestamp) / 1e6 AS leg_seconds,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(latitude - previous.latitude) / 2), 2)
            + cos(radians(previous.latitude)) * cos(radians(latitude))
            * pow(sin(radians(longitude - previous.longitude) / 2), 2)
        )) AS leg_metres
    FROM (SELECT *, lag(fixes) OVER (PARTITION BY device_id ORDER BY event_timestamp, id) AS previous FROM fixes)
)
