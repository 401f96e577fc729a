WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(measured_at) / 1800) - unnest([0, 1])) * 1800) AS window_start
    FROM ({{timed_readings}})
    WHERE abs(micros - epoch_us(arrived_at)) <= 600000000
)
SELECT producer_id, channel, window_start, count(*) AS readings, avg(reading_value) AS mean_value,
    stddev_pop(reading_value) AS stddev_value, max(reading_value) AS max_value
FROM windowed
GROUP BY ALL
