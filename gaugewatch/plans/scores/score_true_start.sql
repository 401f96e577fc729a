WITH centred AS (
    SELECT *,
        reading_value - first_value(reading_value) OVER (PARTITION BY producer_id, channel ORDER BY arrival_no) AS x
    FROM ({{usable_readings}})
)
SELECT arrival_no, producer_id, channel, count(*) OVER earlier AS n_prior,
    coalesce(abs(x - avg(x) OVER earlier) / stddev_pop(x) OVER earlier, 0) AS score,
    n_prior >= 10 AND score >= 4 AND NOT isnan(score) AS is_outlier
FROM centred
WINDOW earlier AS (
    PARTITION BY producer_id, channel ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
