WITH worst AS (
    SELECT *, printf('%.5e', score)::DOUBLE AS severity
    FROM ({{scored_archive}})
    WHERE is_outlier AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY channel, report_date, producer_id ORDER BY severity DESC, arrival_no) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel, report_date ORDER BY severity DESC, arrival_no) AS ranking
    FROM worst
)
SELECT channel, report_date, ranking::INT AS place, arrival_no, producer_id, reading_value, score
FROM ranked
WHERE ranking <= 10
