WITH devices AS (
    SELECT device_id, count(*) AS total, count(*) FILTER (is_delayed) AS delayed FROM readings GROUP BY ALL
)
SELECT 'device_options' AS panel, count(*) AS row_count, NULL::BIGINT AS readings FROM devices
UNION ALL SELECT 'date_bounds', 1, NULL
UNION ALL SELECT 'kpi_row', 1, count(*) FROM readings
UNION ALL SELECT 'live_count', 1, count(*) FROM readings WHERE ingested_at >= TIMESTAMP '2026-03-30 17:55:00'
UNION ALL SELECT 'reading_trend', count(DISTINCT event_date), count(*) FROM readings
UNION ALL SELECT 'device_positions', count(DISTINCT device_id), count(*) FROM readings
UNION ALL SELECT 'device_summary', count(DISTINCT device_id), count(*) FROM readings
UNION ALL SELECT 'quality_breakdown', if(count(*) > 0, 3, 0), count(*) FROM readings
UNION ALL SELECT 'latest_events', least(count(*), 300), least(count(*), 300) FROM readings
UNION ALL SELECT 'top_devices', count(*), coalesce(sum(total), 0)::BIGINT
    FROM (SELECT total FROM devices ORDER BY total DESC LIMIT 10)
UNION ALL SELECT 'worst_offenders', count(*), coalesce(sum(delayed), 0)::BIGINT
    FROM (SELECT delayed FROM devices WHERE delayed > 0 ORDER BY delayed DESC LIMIT 10)
