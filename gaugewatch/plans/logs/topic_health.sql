WITH inspected AS ({{inspected_messages}}), busiest AS (
    SELECT topic, partition_no, device_key AS busiest_key, count(*) AS sent
    FROM inspected
    WHERE reason IS NULL
    GROUP BY topic, partition_no, device_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY sent DESC, device_key) = 1
)
SELECT topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(reason) AS unusable,
    count(DISTINCT device_key) FILTER (reason IS NULL) AS devices,
    count(*) FILTER (reason IS NULL AND producer_id <> device_key) AS key_mismatches,
    any_value(busiest_key) AS busiest_key,
    coalesce(any_value(sent), 0) AS busiest_messages
FROM inspected LEFT JOIN busiest USING (topic, partition_no)
GROUP BY topic, partition_no
