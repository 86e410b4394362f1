WITH first_days AS (SELECT device_id, min(event_date) AS first_date FROM device_days GROUP BY device_id)
SELECT today.event_date, count(*) AS active_devices, count(*) FILTER (first_date = today.event_date) AS new_devices,
    count(*) FILTER (first_date < today.event_date AND eve.device_id IS NULL) AS returning_devices,
    (SELECT count(*) FROM device_days WHERE event_date = today.event_date - 1) - count(eve.device_id) AS lapsed_devices,
    (SELECT count(*) FROM first_days WHERE first_date <= today.event_date) AS known_devices
FROM device_days AS today
JOIN first_days USING (device_id)
LEFT JOIN device_days AS eve ON eve.device_id = today.device_id AND eve.event_date = today.event_date - 1
GROUP BY today.event_date
