SELECT event_date, count(*) AS total_readings, row_number() OVER (ORDER BY event_date)::INT AS day_position
FROM readings
GROUP BY event_date
