WITH timed AS ({{timed_readings}}), instants AS (
    SELECT producer_id, channel, micros, arg_max(reading_value, arrival_no) AS x FROM timed GROUP BY ALL
)
SELECT arrival_no, producer_id, measured_at, reading_value AS use_value,
    CASE WHEN drawn.micros - gen.micros <= 3600000000 THEN gen.x END AS gen_value,
    CASE WHEN drawn.micros - temperature.micros <= 3600000000 THEN temperature.x END AS temperature_value,
    CASE WHEN drawn.micros - humidity.micros <= 3600000000 THEN humidity.x END AS humidity_value,
    CASE WHEN drawn.micros - voltage.micros <= 3600000000 THEN voltage.x END AS voltage_value
FROM (FROM timed WHERE channel = 'use') AS drawn
ASOF LEFT JOIN (FROM instants WHERE channel = 'gen') AS gen USING (producer_id, micros)
ASOF LEFT JOIN (FROM instants WHERE channel = 'temperature') AS temperature USING (producer_id, micros)
ASOF LEFT JOIN (FROM instants WHERE channel = 'humidity') AS humidity USING (producer_id, micros)
ASOF LEFT JOIN (FROM instants WHERE channel = 'voltage') AS voltage USING (producer_id, micros)
