-- Of the eight tests, only the one on event_id can fail while the models are right.
SELECT model, column_name, test_name,
    if(model = 'silver', (SELECT count(*) FROM readings), (SELECT count(*) FROM device_days)) AS rows_tested,
    if(column_name = 'event_id', (SELECT count(*) FROM readings WHERE event_id IS NULL), 0) AS failures,
    column_name <> 'event_id' OR NOT EXISTS (SELECT * FROM readings WHERE event_id IS NULL) AS passed
FROM (VALUES
    ('silver', 'event_id', 'not_null'),
    ('silver', 'device_id', 'not_null'),
    ('silver', 'latitude', 'not_null'),
    ('silver', 'longitude', 'not_null'),
    ('silver', 'data_quality_severity', 'accepted_values'),
    ('gold', 'device_id', 'not_null'),
    ('gold', 'event_date', 'not_null'),
    ('gold', 'reading_count', 'not_null')
) AS declared (model, column_name, test_name)
