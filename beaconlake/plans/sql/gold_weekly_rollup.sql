SELECT ['device_week', 'device', 'week', 'fleet'][grouping(device_id, week_start) + 1] AS rollup_level,
    device_id, week_start, count(*) AS reading_count, count(DISTINCT (device_id, event_date)) AS device_days,
    count(*) FILTER (is_delayed) AS delayed_readings, avg(lag_seconds) AS avg_lag_seconds,
    100 * count(*) FILTER (NOT is_delayed) / count(*) AS on_time_pct
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM readings)
GROUP BY CUBE (device_id, week_start)
HAVING count(*) > 0
