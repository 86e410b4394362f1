SELECT count(*) AS live_count
FROM readings
WHERE ingested_at >= TIMESTAMP '2026-03-30 18:00:00' - INTERVAL 5 MINUTE
