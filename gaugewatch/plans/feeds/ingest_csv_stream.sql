SELECT file_id, time_text, channel, reading_value
FROM ({{csv_cells}})
WHERE NOT is_header AND channel <> 'time' AND reading_value IS NOT NULL
