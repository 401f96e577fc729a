-- Each series is scored twice: as it stood in the first run, and without the values that the repair removes.
WITH stops AS (
    SELECT topic, partition_no, min(msg_offset) AS stop FROM sensor_messages
    WHERE logged_at >= TIMESTAMPTZ '2024-03-08 18:00:00+00'
    GROUP BY ALL
), history AS (
    SELECT channel AS topic, 0 AS partition_no, arrival_no AS msg_offset, producer_id AS device_key, 0 AS run,
        reading_value AS x
    FROM sensor_readings
    UNION ALL
    SELECT topic, partition_no, msg_offset, device_key, if(msg_offset >= stop, 2, 1), reading_value
    FROM ({{decoded_messages}}) LEFT JOIN stops USING (topic, partition_no)
), marked AS (
    SELECT *, (run, partition_no, msg_offset) AS place,
        run < 2 AND NOT isfinite(x) AND row_number() OVER (PARTITION BY topic, device_key ORDER BY place) > 1 AS removed
    FROM history
), series AS (
    SELECT *, 1 AS shown, false AS repaired, (topic, device_key, 1) AS series_key FROM marked WHERE run < 2
    UNION ALL
    SELECT *, 2, bool_or(removed) OVER (PARTITION BY topic, device_key), (topic, device_key, 2) FROM marked
    QUALIFY NOT removed
)
SELECT topic, partition_no, msg_offset, device_key, repaired, n_prior, score, is_outlier
FROM ({{scored_series}})
WHERE run = shown
