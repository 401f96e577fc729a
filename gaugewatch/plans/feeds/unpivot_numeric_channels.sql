SELECT row_id, site_id, sampled_at, channel, {{cell_number}} AS reading_value
FROM (UNPIVOT meter_rows ON use_kw, gen_kw, temp_c, heater_kw INTO NAME channel VALUE cell)
WHERE reading_value IS NOT NULL
