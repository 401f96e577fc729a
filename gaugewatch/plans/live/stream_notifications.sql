WITH checked AS (
    SELECT arrival_no, producer_id, channel, is_outlier AS outlier,
        NOT isfinite(x) OR measured_at IS NULL OR reading_id IS NULL AS incorrect,
        isfinite(x) AND (x < low_limit OR x > high_limit) AS "limit",
        period_s > 0
            AND arrived_at > lag(arrived_at) OVER (PARTITION BY series_key ORDER BY place) + 3 * to_seconds(period_s)
            AS missing
    FROM ({{scored_archive}}) LEFT JOIN devices USING (producer_id) LEFT JOIN channel_limits USING (channel)
)
SELECT arrival_no, kind, producer_id, channel
FROM (UNPIVOT checked ON outlier, incorrect, "limit", missing INTO NAME kind VALUE applies)
WHERE applies
