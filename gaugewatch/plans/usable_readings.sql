-- The readings with a device and a finite value.
SELECT * FROM sensor_readings WHERE producer_id IS NOT NULL AND isfinite(reading_value)
