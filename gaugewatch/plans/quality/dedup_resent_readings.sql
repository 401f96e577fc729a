SELECT arrival_no, reading_id, producer_id, channel, measured_at, reading_value,
    count(*) OVER reading AS copies, count(DISTINCT reading_value) OVER reading > 1 AS values_differ
FROM sensor_readings
WINDOW reading AS (PARTITION BY reading_id, CASE WHEN reading_id IS NULL THEN arrival_no END)
QUALIFY arrival_no = max(arrival_no) OVER reading
