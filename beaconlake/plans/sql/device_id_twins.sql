SELECT device_id, reading_count, first(device_id) OVER spellings AS main_device_id,
    first(reading_count) OVER spellings AS main_reading_count
FROM (SELECT device_id, count(*) AS reading_count FROM iot_events WHERE device_id IS NOT NULL GROUP BY device_id)
WINDOW spellings AS (PARTITION BY lower(trim(device_id, ' ')) ORDER BY reading_count DESC, device_id)
QUALIFY device_id <> main_device_id
