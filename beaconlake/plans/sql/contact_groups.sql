WITH RECURSIVE visits AS (
    SELECT DISTINCT device_id, floor(1024 * latitude) AS cell_y, floor(1024 * longitude) AS cell_x,
        time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS slot
    FROM fixes
),
links AS (
    SELECT DISTINCT a.device_id, b.device_id AS met FROM visits AS a JOIN visits AS b USING (cell_y, cell_x, slot)
),
smallest (device_id, group_id) USING KEY (device_id) AS (
    SELECT DISTINCT device_id, device_id FROM visits
    UNION ALL
    SELECT met, min(smallest.group_id)
    FROM smallest
    JOIN links USING (device_id)
    JOIN recurring.smallest AS known ON known.device_id = met AND smallest.group_id < known.group_id
    GROUP BY met
)
SELECT device_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM smallest
