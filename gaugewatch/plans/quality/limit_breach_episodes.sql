WITH sided AS (
    SELECT *, CASE WHEN reading_value < low_limit THEN 'low' WHEN reading_value > high_limit THEN 'high' END AS side,
        row_number() OVER (PARTITION BY producer_id, channel ORDER BY measured_at, arrival_no) AS place
    FROM ({{timed_readings}}) JOIN channel_limits USING (channel)
), episodes AS (
    SELECT *, place - row_number() OVER (PARTITION BY producer_id, channel, side ORDER BY place) AS episode
    FROM sided
    WHERE side IS NOT NULL
)
SELECT arg_min(arrival_no, place) AS first_arrival_no, producer_id, channel, side,
    min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
    CASE side WHEN 'low' THEN min(reading_value) ELSE max(reading_value) END AS worst_value
FROM episodes
GROUP BY producer_id, channel, side, episode
