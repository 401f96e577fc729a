WITH delays AS (
    SELECT producer_id, floor((epoch_us(arrived_at) - epoch_us(measured_at)) / 1000)::BIGINT AS delay,
        measured_at < max(measured_at) OVER (PARTITION BY producer_id, channel ORDER BY arrival_no) AS overtaken
    FROM sensor_readings
    WHERE producer_id IS NOT NULL AND measured_at IS NOT NULL
)
SELECT producer_id, count(*) AS readings, count(*) FILTER (overtaken) AS out_of_order,
    list(delay ORDER BY delay)[(readings + 1) // 2] AS median_delay_ms,
    list(delay ORDER BY delay)[(readings * 99 + 99) // 100] AS p99_delay_ms,
    max(delay) AS max_delay_ms
FROM delays
GROUP BY producer_id
