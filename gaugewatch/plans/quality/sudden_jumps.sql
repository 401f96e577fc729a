SELECT arrival_no, producer_id, channel, measured_at, lag(reading_value) OVER series AS previous_value,
    reading_value - previous_value AS step
FROM ({{timed_readings}}) JOIN channel_limits USING (channel)
WINDOW series AS (PARTITION BY producer_id, channel ORDER BY measured_at, arrival_no)
QUALIFY abs(step) > max_step AND measured_at <= lag(measured_at) OVER series + INTERVAL 1 HOUR
