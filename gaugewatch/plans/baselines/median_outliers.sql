WITH centred AS (
    SELECT *, median(reading_value) OVER (PARTITION BY producer_id, channel) AS median_value
    FROM ({{usable_readings}})
)
SELECT arrival_no, producer_id, channel, reading_value, median_value,
    median(abs(reading_value - median_value)) OVER series AS mad,
    abs(reading_value - median_value) / (1.4826 * mad) AS score
FROM centred
WINDOW series AS (PARTITION BY producer_id, channel)
QUALIFY count(*) OVER series >= 10 AND mad > 0 AND score >= 4
