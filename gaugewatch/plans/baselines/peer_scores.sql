WITH levels AS (
    SELECT producer_id, date_trunc('hour', measured_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        device_kind, avg(reading_value) / any_value(rated_gain) AS use_level
    FROM ({{timed_readings}}) JOIN devices USING (producer_id)
    WHERE channel = 'use' AND device_kind IS NOT NULL AND rated_gain > 0 AND isfinite(rated_gain)
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS n_peers,
    CASE WHEN n_peers >= 5 AND min(use_level) OVER peers < max(use_level) OVER peers
        THEN abs(use_level - avg(use_level) OVER peers) / stddev_pop(use_level) OVER peers
    END AS score,
    coalesce(score >= 4, false) AS is_outlier
FROM levels
WINDOW peers AS (
    PARTITION BY device_kind, hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
