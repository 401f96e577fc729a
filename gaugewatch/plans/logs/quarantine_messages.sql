SELECT topic, partition_no, msg_offset, reason, payload_bytes
FROM ({{inspected_messages}})
WHERE reason IS NOT NULL
