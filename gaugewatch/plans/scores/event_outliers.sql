WITH series AS (
    SELECT *, user_id AS series_key, row_number() OVER (ORDER BY ts NULLS LAST, event_id, value) AS place, value AS x
    FROM events
    WHERE user_id IS NOT NULL AND value IS NOT NULL
)
SELECT event_id, {'user_id': user_id, 'ts': ts, 'value': value} AS original, score
FROM ({{scored_series}})
WHERE is_outlier
