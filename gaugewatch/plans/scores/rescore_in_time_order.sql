WITH series AS (
    SELECT *, (producer_id, channel, by_time) AS series_key, reading_value AS x,
        (CASE WHEN by_time THEN measured_at END, arrival_no) AS place
    FROM (SELECT *, unnest([false, true]) AS by_time FROM sensor_readings)
    WHERE producer_id IS NOT NULL AND measured_at IS NOT NULL
), scored AS ({{scored_series}})
SELECT arrival_no, arrived.producer_id, arrived.channel, arrived.score AS arrival_score, measured.score AS time_score,
    CASE WHEN arrived.is_outlier THEN 'retract' ELSE 'add' END AS correction
FROM scored AS arrived JOIN scored AS measured USING (arrival_no)
WHERE NOT arrived.by_time AND measured.by_time AND arrived.is_outlier <> measured.is_outlier
