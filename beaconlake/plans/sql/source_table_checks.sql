WITH outcomes AS (
    SELECT id, device_id IS NULL AS device_id_null, latitude IS NULL AS latitude_null,
        longitude IS NULL AS longitude_null, event_timestamp IS NULL AS event_timestamp_null,
        ingested_at IS NULL AS ingested_at_null,
        latitude NOT BETWEEN -90 AND 90 AS latitude_range, longitude NOT BETWEEN -180 AND 180 AS longitude_range,
        ingested_at < event_timestamp AS ingested_before_event,
        EXISTS (
            SELECT * FROM iot_events AS other
            WHERE other.device_id = own.device_id AND other.event_timestamp = own.event_timestamp AND other.id < own.id
        ) AS duplicate_reading
    FROM iot_events AS own
    -- A row without an id keeps every check in the report when the table is empty.
    UNION ALL BY NAME SELECT NULL AS id
)
SELECT check_name, count(id) AS rows_tested, count(*) FILTER (fails) AS failures,
    min(id) FILTER (fails) AS first_failing_id, failures = 0 AS passed
FROM outcomes UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY check_name
