SELECT outlier.arrival_no, outlier.producer_id, outlier.channel, outlier.reading_value, outlier.score,
    count(*) FILTER (near.arrived_at < outlier.arrived_at) AS n_before,
    avg(near.reading_value) FILTER (near.arrived_at < outlier.arrived_at) AS mean_before,
    count(*) FILTER (near.arrived_at > outlier.arrived_at) AS n_after,
    avg(near.reading_value) FILTER (near.arrived_at > outlier.arrived_at) AS mean_after
FROM ({{scored_archive}}) AS outlier
LEFT JOIN ({{usable_readings}}) AS near
    ON near.producer_id = outlier.producer_id AND near.channel = outlier.channel
    AND near.arrived_at BETWEEN outlier.arrived_at - INTERVAL 1 HOUR AND outlier.arrived_at + INTERVAL 1 HOUR
WHERE is_outlier
GROUP BY ALL
