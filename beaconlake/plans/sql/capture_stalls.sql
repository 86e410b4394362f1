WITH waits AS (
    SELECT changed_at, min(cdc_processed_at) AS captured_at
    FROM changes
    WHERE cdc_operation <> 'r'
    GROUP BY id, cdc_operation, changed_at
    HAVING captured_at > changed_at + INTERVAL 60 SECOND
),
openings AS (
    SELECT DISTINCT changed_at AS started_at
    FROM waits AS own
    WHERE NOT EXISTS (SELECT * FROM waits WHERE changed_at < own.changed_at AND captured_at >= own.changed_at)
)
SELECT started_at, max(captured_at) AS ended_at, count(*) AS delayed_changes,
    max(date_diff('millisecond', changed_at, captured_at)) AS longest_wait_ms
FROM waits
ASOF JOIN openings ON changed_at >= started_at
GROUP BY started_at
