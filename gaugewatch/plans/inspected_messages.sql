-- Every message with its reading, and a reason unless it is well-formed.
WITH parsed AS (
    SELECT *, try(decode(msg_key)) AS key_text, try_cast(try(decode(payload)) AS JSON) AS body,
        '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}' AS uuid
    FROM sensor_messages
)
SELECT topic, partition_no, msg_offset, logged_at, octet_length(payload) AS payload_bytes,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN key_text IS NULL OR NOT regexp_full_match(key_text, uuid) THEN 'bad_key'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT list_has_all(['timestamp', 'value', 'id', 'producerId'], json_keys(body)) THEN 'unknown_field'
        WHEN json_type(body, 'timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR NOT regexp_full_match(body ->> 'value', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
            OR NOT regexp_full_match(body ->> 'id', uuid)
            OR NOT regexp_full_match(body ->> 'producerId', uuid) THEN 'bad_field'
    END AS reason,
    lower(key_text) AS device_key,
    try(epoch_ms((body ->> 'timestamp')::BIGINT)) AT TIME ZONE 'UTC' AS measured_at,
    coalesce(try_cast(body ->> 'value' AS DOUBLE), 0) AS reading_value,
    lower(body ->> 'id') AS reading_id,
    lower(body ->> 'producerId') AS producer_id
FROM parsed
