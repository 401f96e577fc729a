WITH centred AS (
    SELECT *, x - first_value(x) OVER (PARTITION BY series_key ORDER BY place) AS shift FROM ({{scored_archive}})
), compared AS (
    SELECT channel, is_outlier, n_prior,
        abs(shift - avg(shift) FILTER (isfinite(shift)) OVER earlier)
            / stddev_pop(shift) FILTER (isfinite(shift)) OVER earlier AS textbook,
        coalesce(bool_and(isfinite(shift)) OVER earlier AND textbook >= 4 AND NOT isnan(textbook), false) AS would_be
    FROM centred
    WINDOW earlier AS (PARTITION BY series_key ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT channel, count(*) AS readings,
    count(*) FILTER (is_outlier AND would_be) AS kept_alerts,
    count(*) FILTER (is_outlier AND NOT would_be) AS dropped_alerts,
    count(*) FILTER (would_be AND NOT is_outlier) AS added_alerts,
    count(*) FILTER (would_be AND n_prior < 10) AS early_alerts
FROM compared
GROUP BY channel
