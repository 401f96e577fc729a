SELECT channel,
    count(*) FILTER (is_header) AS files,
    count(*) FILTER (NOT is_header AND reading_value IS NOT NULL) AS numeric_cells,
    count(*) FILTER (NOT is_header AND cell IS NULL) AS missing_cells,
    count(*) FILTER (NOT is_header AND cell IS NOT NULL AND reading_value IS NULL) AS rejected_cells,
    min(reading_value) FILTER (NOT is_header AND isfinite(reading_value)) AS min_value,
    max(reading_value) FILTER (NOT is_header AND isfinite(reading_value)) AS max_value
FROM ({{csv_cells}})
GROUP BY channel
