SELECT device_key, to_timestamp(floor(epoch(logged_at) / 900) * 900) AS window_start,
    avg(reading_value) FILTER (topic = 'use') AS mean_use,
    avg(reading_value) FILTER (topic = 'gen') AS mean_gen,
    mean_use - mean_gen AS net_use
FROM ({{decoded_messages}})
WHERE topic IN ('use', 'gen') AND isfinite(reading_value)
GROUP BY device_key, window_start
