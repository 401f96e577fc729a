WITH series AS (
    SELECT producer_id AS series_key, (0, 0, arrival_no) AS place, reading_value AS x,
        NULL AS partition_no, NULL AS msg_offset
    FROM sensor_readings
    WHERE channel = 'use'
    UNION ALL
    SELECT device_key, (1, partition_no, msg_offset), reading_value, partition_no, msg_offset
    FROM ({{decoded_messages}})
    WHERE topic = 'use'
)
SELECT partition_no, msg_offset, series_key AS device_key, n_prior, score, is_outlier
FROM ({{scored_series}})
WHERE msg_offset IS NOT NULL
