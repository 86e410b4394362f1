WITH encoded AS (
    SELECT *, TRY(from_base64(envelope ->> ('$.after.' || axis || '.value'))) AS bytes,
        TRY_CAST(envelope ->> ('$.after.' || axis || '.scale') AS BIGINT) AS scale
    FROM envelopes, unnest(['latitude', 'longitude']) AS axes (axis)
    WHERE 'OBJECT' IN (json_type(envelope, '$.after.latitude'), json_type(envelope, '$.after.longitude'))
),
decoded AS (
    SELECT *, TRY_CAST('0x' || hex(bytes) AS UBIGINT)::HUGEINT AS unsigned,
        CASE WHEN scale BETWEEN 0 AND 18 AND octet_length(bytes) BETWEEN 1 AND 8
            THEN (unsigned - if(hex(bytes) >= '8', 1::HUGEINT << (8 * octet_length(bytes)), 0)) / pow(10, scale)
        END AS degrees
    FROM encoded
)
SELECT topic_partition, topic_offset, event_id, device_id,
    max(coalesce(latitude, degrees)) FILTER (axis = 'latitude') AS latitude,
    max(coalesce(longitude, degrees)) FILTER (axis = 'longitude') AS longitude
FROM decoded
GROUP BY topic_partition, topic_offset, event_id, device_id
