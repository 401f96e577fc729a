SELECT partition_no, msg_offset, logged_at, reading_id, producer_id, measured_at, reading_value, score,
    count(*) OVER reading AS deliveries
FROM ({{readable_alerts}})
WINDOW reading AS (PARTITION BY reading_id, producer_id, measured_at)
QUALIFY row_number() OVER (reading ORDER BY logged_at, partition_no, msg_offset) = 1
