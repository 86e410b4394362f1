SELECT device_id, count(*) FILTER (is_delayed) AS delayed, 0::BIGINT AS invalid_location,
    round(1000 * (count(*) - delayed) / count(*)) / 10 AS on_time_pct,
    row_number() OVER (ORDER BY delayed DESC, device_id)::INT AS device_rank
FROM readings
GROUP BY device_id
HAVING delayed > 0
QUALIFY device_rank <= 10
