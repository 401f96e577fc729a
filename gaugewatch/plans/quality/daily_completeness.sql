WITH dates AS (
    SELECT list(DISTINCT (arrived_at AT TIME ZONE 'UTC')::DATE) AS dates FROM sensor_readings
), expected AS (
    SELECT producer_id, period_s, unnest((SELECT dates FROM dates)) AS report_date FROM devices WHERE period_s > 0
), delivered AS (
    SELECT producer_id, (measured_at AT TIME ZONE 'UTC')::DATE AS report_date, micros
    FROM ({{timed_readings}})
    WHERE channel = 'use'
)
SELECT producer_id, report_date, ceil(86400 / period_s)::BIGINT AS expected_slots,
    count(DISTINCT (micros - epoch_us(report_date)) // 1000000 // period_s) AS filled_slots,
    filled_slots / expected_slots AS completeness
FROM expected LEFT JOIN delivered USING (producer_id, report_date)
GROUP BY producer_id, report_date, period_s
