SELECT selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, device_id)::INT AS device_rank,
    device_id, count(*) AS total_readings
FROM dashboard_selections
JOIN readings
    ON (device_ids IS NULL OR list_contains(device_ids, device_id))
    AND event_date BETWEEN start_date AND coalesce(end_date, start_date)
GROUP BY selection_id, device_id
QUALIFY device_rank <= 10
