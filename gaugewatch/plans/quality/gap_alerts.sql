WITH pairs AS (
    SELECT producer_id, channel, period_s * 1000000::BIGINT AS period, measured_at AS gap_end,
        lag(measured_at) OVER (PARTITION BY producer_id, channel ORDER BY measured_at) AS gap_start,
        epoch_us(gap_end) - epoch_us(gap_start) AS length
    FROM sensor_readings JOIN devices USING (producer_id)
    WHERE measured_at IS NOT NULL AND period_s > 0
)
SELECT producer_id, channel, gap_start, gap_end, length // period - 1 AS missed_readings
FROM pairs
WHERE length > 3 * period
