WITH latencies AS (
    SELECT appended_at::DATE AS append_date,
        date_diff('millisecond', event_timestamp, ingested_at) AS landing,
        date_diff('millisecond', source_captured_at, cdc_processed_at) AS capture,
        date_diff('millisecond', cdc_processed_at, appended_at) AS publish
    FROM (SELECT date_trunc('millisecond', COLUMNS('.*(?:_at|_timestamp)$')) FROM envelopes WHERE cdc_operation = 'c')
)
SELECT append_date, hop, len(sorted) AS sample_count, sorted[(50 * sample_count + 99) // 100] AS p50_ms,
    sorted[(95 * sample_count + 99) // 100] AS p95_ms, sorted[-1] AS max_ms
FROM (
    SELECT append_date, hop, list(latency ORDER BY latency) AS sorted
    FROM latencies UNPIVOT (latency FOR hop IN (landing, capture, publish))
    GROUP BY ALL
)
