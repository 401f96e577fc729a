SELECT partition_no, msg_offset, device_key, site_id, reading_value,
    CASE WHEN rated_gain > 0 AND isfinite(rated_gain) THEN reading_value / rated_gain END AS calibrated_value
FROM ({{decoded_messages}}) LEFT JOIN devices ON devices.producer_id = device_key
WHERE topic = 'use'
