SELECT gap.id, gap.device_id, gap.event_timestamp, donor.id AS donor_id, donor.latitude, donor.longitude
FROM timed_rows AS gap
LEFT JOIN fixes AS donor
    ON donor.device_id = gap.device_id
    AND donor.event_timestamp BETWEEN gap.event_timestamp - INTERVAL 300 SECOND AND gap.event_timestamp
WHERE gap.latitude IS NULL OR gap.longitude IS NULL
QUALIFY row_number() OVER (PARTITION BY gap.id ORDER BY donor.event_timestamp DESC, donor.id DESC) = 1
