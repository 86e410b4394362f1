SELECT status, count(device_id) AS reading_count,
    100 * count(device_id) / (SELECT count(*) FROM readings) AS share_pct
FROM (VALUES ('On-Time', false), ('Delayed', true), ('Invalid Location', NULL)) AS slices (status, is_delayed)
LEFT JOIN readings USING (is_delayed)
WHERE EXISTS (SELECT * FROM readings)
GROUP BY status
