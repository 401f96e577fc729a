WITH counts AS (
    SELECT floor(epoch(logged_at))::BIGINT AS second_no, count(*) AS messages FROM sensor_messages GROUP BY ALL
), seconds AS (
    SELECT unnest(generate_series(min(second_no), max(second_no))) AS second_no FROM counts
)
SELECT to_timestamp(second_no) AS second_start, coalesce(messages, 0) AS messages
FROM seconds LEFT JOIN counts USING (second_no)
