SELECT to_timestamp(floor(epoch(logged_at))) AS second_start, count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM sensor_messages
GROUP BY ALL
