WITH instants AS (
    SELECT producer_id, channel, measured_at, arg_max(reading_value, arrival_no) AS stuck_value
    FROM ({{timed_readings}})
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY producer_id, channel ORDER BY measured_at)
        - row_number() OVER (PARTITION BY producer_id, channel, stuck_value ORDER BY measured_at) AS run
    FROM instants
)
SELECT producer_id, channel, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
    stuck_value
FROM runs
WHERE stuck_value <> 0
GROUP BY producer_id, channel, stuck_value, run
HAVING readings >= 5
