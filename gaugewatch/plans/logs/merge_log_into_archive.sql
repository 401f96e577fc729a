WITH archived AS (
    SELECT lower(reading_id) AS id, channel, producer_id, measured_at, reading_value
    FROM sensor_readings
    WHERE reading_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no DESC) = 1
), logged AS (
    SELECT reading_id, topic AS channel, device_key AS producer_id, measured_at, reading_value
    FROM ({{decoded_messages}})
    WHERE reading_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY (logged_at, topic, partition_no, msg_offset) DESC) = 1
)
SELECT *, CASE WHEN reading_id IN (SELECT id FROM archived) THEN 'both' ELSE 'log' END AS origin FROM logged
UNION ALL
SELECT *, 'archive' FROM archived WHERE id NOT IN (SELECT reading_id FROM logged)
