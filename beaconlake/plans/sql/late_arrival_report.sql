SELECT event_date, (appended_at::DATE - event_date)::INT AS days_late, count(*) AS reading_count,
    count(DISTINCT device_id) AS device_count,
    100 * sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY event_date) AS complete_pct
FROM readings
GROUP BY event_date, days_late
