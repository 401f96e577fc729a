-- One row per line of the CSV files and name in its header.
WITH named AS (SELECT *, unnest(names) AS channel FROM ({{csv_lines}}))
SELECT file_id, is_header, channel,
    cells[list_position(names, 'time')] AS time_text,
    cells[list_position(names, channel)] AS cell,
    {{cell_number}} AS reading_value
FROM named
