WITH instants AS (
    SELECT producer_id, channel, micros, arg_max(reading_value, arrival_no) AS x FROM ({{timed_readings}}) GROUP BY ALL
), grid AS (
    SELECT DISTINCT producer_id, channel, (micros // 900000000 + unnest(range(-1, 10))) * 900000000 AS micros
    FROM instants
)
SELECT producer_id, channel, make_timestamp(grid.micros) AT TIME ZONE 'UTC' AS grid_at,
    earlier.x + (later.x - earlier.x) * (grid.micros - earlier.micros) / greatest(later.micros - earlier.micros, 1)
        AS grid_value,
    earlier.micros < later.micros AS interpolated
FROM grid
ASOF JOIN instants AS earlier USING (producer_id, channel, micros)
ASOF JOIN (SELECT (producer_id, channel) AS series, micros, x FROM instants) AS later
    ON (producer_id, channel) = later.series AND grid.micros <= later.micros
WHERE later.micros - earlier.micros <= 7200000000
