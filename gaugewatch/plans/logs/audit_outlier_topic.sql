WITH replayed AS (
    WITH sensor_messages AS (SELECT * FROM retained_messages)
    SELECT reading_id, producer_id, measured_at, score FROM ({{scored_power_topic}}) WHERE is_outlier
), sides AS (
    SELECT * FROM replayed UNION ALL SELECT reading_id, producer_id, measured_at, NULL FROM ({{readable_alerts}})
)
SELECT reading_id, producer_id, measured_at, count(score) AS expected, count(*) - expected AS delivered,
    CASE WHEN delivered < expected THEN 'lost' WHEN expected = 0 THEN 'unexpected' ELSE 'repeated' END AS finding,
    max(score) AS replay_score
FROM sides
GROUP BY reading_id, producer_id, measured_at
HAVING expected <> delivered
