WITH sides AS (
    SELECT producer_id, channel, reading_value AS x, false AS is_new FROM ({{usable_readings}})
    UNION ALL
    SELECT device_key, topic, reading_value, true FROM ({{decoded_messages}}) WHERE isfinite(reading_value)
), gaps AS (
    SELECT *, count(*) FILTER (is_new) OVER so_far / count(*) FILTER (is_new) OVER series
        - count(*) FILTER (NOT is_new) OVER so_far / count(*) FILTER (NOT is_new) OVER series AS gap
    FROM sides
    WINDOW series AS (PARTITION BY producer_id, channel), so_far AS (PARTITION BY producer_id, channel ORDER BY x)
)
SELECT producer_id, channel, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
    avg(x) FILTER (NOT is_new) AS mean_old, avg(x) FILTER (is_new) AS mean_new, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY producer_id, channel
HAVING n_old >= 20 AND n_new >= 20
