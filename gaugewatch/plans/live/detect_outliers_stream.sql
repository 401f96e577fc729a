SELECT partition_no, msg_offset, reading_id AS message_key, measured_at, reading_value, producer_id, score
FROM ({{scored_power_topic}})
WHERE is_outlier
