SELECT device_key, count(*) OVER (PARTITION BY device_key) AS outliers,
    reading_id AS last_reading_id, reading_value AS last_reading_value, score AS last_score
FROM ({{scored_power_topic}})
WHERE is_outlier
QUALIFY n_prior = max(n_prior) OVER (PARTITION BY device_key)
