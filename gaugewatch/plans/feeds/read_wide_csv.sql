SELECT file_id,
    cells[list_position(names, 'time')] AS time_text,
    cells[list_position(names, 'use')] AS use_text,
    cells[list_position(names, 'gen')] AS gen_text,
    cells[list_position(names, 'Temp.out [C]')] AS temp_text,
    cells[list_position(names, 'heater, hall')] AS hall_heater_text,
    cells[list_position(names, 'remark')] AS remark
FROM ({{csv_lines}})
WHERE NOT is_header
