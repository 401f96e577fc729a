SELECT arrival_no, producer_id, channel, count(*) OVER baseline AS n_baseline,
    CASE WHEN n_baseline >= 10 AND min(reading_value) OVER baseline < max(reading_value) OVER baseline
        THEN abs(reading_value - avg(reading_value) OVER baseline) / stddev_pop(reading_value) OVER baseline
    END AS score,
    coalesce(score >= 4, false) AS is_outlier
FROM ({{timed_readings}})
WINDOW baseline AS (
    PARTITION BY producer_id, channel ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
