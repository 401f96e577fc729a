WITH series AS (
    SELECT *, (producer_id, channel) AS series_key, (arrived_at, arrival_no) AS place, reading_value AS x,
        lag(arrived_at) OVER (PARTITION BY producer_id, channel, reading_id ORDER BY place) AS delivered_at
    FROM sensor_readings
    WHERE producer_id IS NOT NULL
    QUALIFY reading_id IS NULL OR delivered_at IS NULL OR arrived_at > delivered_at + INTERVAL 1 HOUR
)
SELECT arrival_no, producer_id, channel, reading_id, reading_value, score FROM ({{scored_series}}) WHERE is_outlier
