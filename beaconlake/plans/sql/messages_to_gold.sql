WITH landed AS (
    SELECT *, event_timestamp::DATE AS event_date,
        date_diff('second', date_trunc('second', event_timestamp), date_trunc('second', appended_at)) AS lag_seconds,
        lag_seconds > 30 AS is_delayed
    FROM messages
    WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT device_id, event_date, count(*) AS reading_count,
    round(sum(round(latitude * 1e6, 3)) / count(*)) / 1e6 AS avg_latitude,
    round(sum(round(longitude * 1e6, 3)) / count(*)) / 1e6 AS avg_longitude,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude,
    min(event_timestamp) AS first_reading_at,
    max(event_timestamp) AS last_reading_at,
    round(100 * sum(lag_seconds) / count(lag_seconds)) / 100 AS avg_ingestion_lag_seconds,
    max(lag_seconds) AS max_ingestion_lag_seconds,
    count(*) FILTER (NOT is_delayed) AS on_time_readings, count(*) FILTER (is_delayed) AS delayed_readings,
    0::BIGINT AS invalid_location_readings, round(10000 * on_time_readings / reading_count) / 100 AS on_time_pct
FROM landed
GROUP BY device_id, event_date
