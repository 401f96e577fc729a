SELECT arrival_no, producer_id, channel, count(*) OVER baseline AS n_baseline,
    avg(reading_value) OVER baseline AS expected_value,
    CASE WHEN n_baseline >= 5 AND min(reading_value) OVER baseline < max(reading_value) OVER baseline
        THEN abs(reading_value - expected_value) / stddev_pop(reading_value) OVER baseline
    END AS score,
    coalesce(score >= 4, false) AS is_outlier
FROM (SELECT *, measured_at AT TIME ZONE 'UTC' AS utc FROM ({{timed_readings}}))
WINDOW baseline AS (
    PARTITION BY producer_id, channel, hour(utc) ORDER BY utc::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
