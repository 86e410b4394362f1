-- Leaves out id and ingested_at, which are assigned on landing.
SELECT device_id, if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS event_timestamp
FROM (
    SELECT *,
        regexp_extract(
            sent_at,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d:[0-5]\d))?$',
            ['local', 'sign', 'shift']
        ) AS iso,
        regexp_extract(sent_at, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS millis,
        coalesce(
            TRY(epoch_ms(TRY_CAST(millis AS BIGINT))),
            TRY_CAST(iso['local'] AS TIMESTAMP)
                - coalesce(TRY_CAST(iso['shift'] || ':00' AS INTERVAL), INTERVAL 0 HOUR) * if(iso['sign'] = '-', -1, 1)
        ) AS moment
    FROM device_messages
)
