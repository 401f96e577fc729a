SELECT device_key, {{final_moments}}, count(*) FILTER (is_outlier) AS outliers
FROM ({{scored_power_topic}})
GROUP BY device_key
