WITH positions AS (
    SELECT * FROM fixes QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp DESC, id DESC) = 1
),
distances AS (
    SELECT a.device_id, b.device_id AS neighbour_id, 2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) AS distance_m
    FROM positions AS a
    JOIN positions AS b ON a.device_id <> b.device_id AND b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
)
SELECT device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY round(distance_m, 3), neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance_m
FROM distances
WHERE distance_m <= 5000
QUALIFY neighbour_rank <= 3
