WITH marked AS (
    SELECT *, (arrived_at, arrival_no) AS place, reading_value AS x,
        arrived_at > lag(arrived_at) OVER (PARTITION BY producer_id, channel ORDER BY place) + INTERVAL 8 HOUR AS opens
    FROM sensor_readings
    WHERE producer_id IS NOT NULL
), series AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY producer_id, channel ORDER BY place) AS session_no,
        (producer_id, channel, session_no) AS series_key
    FROM marked
)
SELECT arrival_no, producer_id, channel, n_prior, score, is_outlier FROM ({{scored_series}})
