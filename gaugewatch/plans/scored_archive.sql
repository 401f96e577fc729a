-- The archive, scored per device and channel in the order of arrival.
WITH series AS (
    SELECT *, (producer_id, channel) AS series_key, arrival_no AS place, reading_value AS x,
        (arrived_at AT TIME ZONE 'UTC')::DATE AS report_date
    FROM sensor_readings
    WHERE producer_id IS NOT NULL
)
SELECT * FROM ({{scored_series}})
