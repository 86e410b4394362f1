SELECT own.device_id, own.event_date,
    sum(past.reading_count) FILTER (own.event_date - past.event_date < 7)::BIGINT AS readings_7d,
    100 * sum(past.on_time) FILTER (own.event_date - past.event_date < 7) / readings_7d AS on_time_pct_7d,
    100 * sum(past.on_time) FILTER (own.event_date - past.event_date >= 7)
        / sum(past.reading_count) FILTER (own.event_date - past.event_date >= 7) AS previous_pct_7d
FROM device_days AS own
JOIN device_days AS past ON past.device_id = own.device_id AND own.event_date - past.event_date BETWEEN 0 AND 13
GROUP BY own.device_id, own.event_date
