SELECT producer_id, arrived_at AS last_heard_at, arrived_at + INTERVAL 8 HOUR AS due_at
FROM sensor_readings
WHERE producer_id IS NOT NULL
QUALIFY due_at < coalesce(
    lead(arrived_at) OVER (PARTITION BY producer_id ORDER BY arrived_at), (SELECT max(arrived_at) FROM sensor_readings)
)
