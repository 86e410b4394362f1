SELECT *, row_number() OVER (ORDER BY device_rank DESC)::INT AS chart_position
FROM (
    SELECT device_id, count(*) AS total_readings,
        row_number() OVER (ORDER BY count(*) DESC, device_id)::INT AS device_rank
    FROM readings
    GROUP BY device_id
)
WHERE device_rank <= 10
