-- The readings on the power topic, scored per message key in log order.
WITH series AS (
    SELECT *, device_key AS series_key, (partition_no, msg_offset) AS place, reading_value AS x
    FROM ({{decoded_messages}})
    WHERE topic = 'use'
)
SELECT * FROM ({{scored_series}})
