SELECT zoom, least(floor(pow(2, zoom) * (longitude + 180) / 360), pow(2, zoom) - 1)::INT AS tile_x,
    floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS reading_count, count(DISTINCT device_id) AS device_count,
    count(*) FILTER (is_delayed) AS delayed_readings
FROM fixes, unnest([10, 13, 16]) AS zooms (zoom)
WHERE abs(latitude) <= 85
GROUP BY ALL
