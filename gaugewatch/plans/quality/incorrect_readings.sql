SELECT arrival_no, readings.producer_id, channel, concat_ws(',',
    CASE WHEN readings.producer_id IS NULL THEN 'no_device' WHEN devices.producer_id IS NULL THEN 'unknown_device' END,
    CASE WHEN reading_id IS NULL THEN 'no_id' END,
    CASE
        WHEN measured_at IS NULL THEN 'no_time'
        WHEN measured_at > arrived_at + INTERVAL 60 SECOND THEN 'future_time'
        WHEN measured_at < arrived_at - INTERVAL 720 HOUR THEN 'stale_time'
    END,
    CASE WHEN NOT isfinite(reading_value) THEN 'not_finite' END
) AS reasons
FROM sensor_readings AS readings LEFT JOIN devices USING (producer_id)
WHERE reasons <> ''
