-- The alerts on the outlier topic that have a score and a well-formed reading.
WITH alerts AS (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS alert FROM outlier_messages
), sensor_messages AS (
    SELECT alert ->> 'stdevRation' AS topic, partition_no, msg_offset, logged_at,
        encode('00000000-0000-0000-0000-000000000000') AS msg_key, encode((alert -> 'original')::VARCHAR) AS payload
    FROM alerts
    WHERE json_type(alert, 'stdevRation') IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (alert ->> 'stdevRation') = 'Infinity'
)
SELECT * EXCLUDE (topic), topic::DOUBLE AS score FROM ({{decoded_messages}})
