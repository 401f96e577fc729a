SELECT topic, partition_no, msg_offset, device_key, measured_at, reading_value, reading_id, producer_id
FROM ({{decoded_messages}})
