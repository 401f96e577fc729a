-- The readings with a device, a finite value and a measuring time.
SELECT *, epoch_us(measured_at) AS micros FROM ({{usable_readings}}) WHERE measured_at IS NOT NULL
