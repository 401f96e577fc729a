-- The non-empty lines of the CSV files, split into cells, with the names in their file's header.
WITH split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
    FROM meter_csv_lines
    WHERE line_text <> ''
)
SELECT file_id, cells, first_value(cells) OVER file AS names, row_number() OVER file = 1 AS is_header
FROM split
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
