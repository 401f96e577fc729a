SELECT producer_id, channel,
    min(arrival_no) FILTER (NOT isfinite(entry)) AS spoilt_by,
    arg_min(arrived_at, arrival_no) FILTER (NOT isfinite(entry)) AS blind_since,
    count(*) FILTER (NOT sound) AS unjudged_readings
FROM ({{scored_archive}})
GROUP BY producer_id, channel
HAVING spoilt_by IS NOT NULL
