SELECT site_id, channel, report_date, count(*) AS readings, count(*) FILTER (is_outlier) AS outliers,
    count(*) FILTER (isinf(score)) AS infinite_outliers,
    count(DISTINCT producer_id) FILTER (is_outlier) AS devices_affected,
    outliers / readings AS outlier_rate
FROM ({{scored_archive}}) LEFT JOIN devices USING (producer_id)
GROUP BY site_id, channel, report_date
