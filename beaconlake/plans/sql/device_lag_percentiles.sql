SELECT device_id, len(sorted) AS lag_count, sorted[(50 * lag_count + 99) // 100] AS p50_seconds,
    sorted[(95 * lag_count + 99) // 100] AS p95_seconds, sorted[(99 * lag_count + 99) // 100] AS p99_seconds,
    sorted[-1] AS max_seconds
FROM (
    SELECT device_id, list(lag_seconds ORDER BY lag_seconds) AS sorted
    FROM readings
    WHERE lag_seconds IS NOT NULL
    GROUP BY device_id
)
