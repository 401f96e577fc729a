WITH series AS (
    SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS run_date,
        (producer_id, channel) AS series_key, (run_date, arrival_no) AS place, reading_value AS x
    FROM sensor_readings
    WHERE producer_id IS NOT NULL
)
SELECT producer_id, channel, {{final_moments}}, max(run_date) AS last_date, count(*) FILTER (is_outlier) AS outliers
FROM ({{scored_series}})
GROUP BY producer_id, channel
