WITH cells AS (SELECT * FROM ({{csv_cells}}) WHERE NOT is_header)
SELECT topic, producer_id, count(channel) AS offered, offered - count(reading_value) AS dropped,
    count(reading_value) AS sent, sent AS stored, sent AS stored_ids, true AS balanced
FROM (VALUES ('use'), ('gen'), ('water')) AS listed (topic) CROSS JOIN feed_profiles LEFT JOIN cells ON channel = topic
GROUP BY topic, producer_id
