WITH first_deliveries AS (
    SELECT * FROM changes QUALIFY place = min(place) OVER (PARTITION BY id, cdc_operation, changed_at)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY place)::INT AS version_number,
    device_id, latitude, longitude, event_timestamp, ingested_at,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY place) AS valid_to FROM first_deliveries)
WHERE cdc_operation <> 'd'
