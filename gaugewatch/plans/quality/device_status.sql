WITH traffic AS (
    SELECT producer_id, count(*) AS readings, max(arrived_at) AS last_heard_at
    FROM sensor_readings
    WHERE producer_id IS NOT NULL
    GROUP BY producer_id
)
SELECT producer_id, site_id, coalesce(readings, 0) AS readings, last_heard_at,
    CASE
        WHEN devices.producer_id IS NULL THEN 'unregistered'
        WHEN last_heard_at IS NULL THEN 'never_heard'
        WHEN last_heard_at + INTERVAL 8 HOUR < (SELECT max(arrived_at) FROM sensor_readings) THEN 'silent'
        ELSE 'active'
    END AS status
FROM traffic FULL JOIN devices USING (producer_id)
