WITH marked AS (
    SELECT site_id, producer_id, arrived_at, score,
        arrived_at > lag(arrived_at) OVER (PARTITION BY site_id ORDER BY arrived_at) + INTERVAL 5 MINUTE AS opens
    FROM ({{scored_archive}}) JOIN devices USING (producer_id)
    WHERE is_outlier AND isfinite(score) AND site_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY arrived_at) AS incident FROM marked
)
SELECT site_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS outliers,
    count(DISTINCT producer_id) AS devices, max(score) AS max_score
FROM numbered
GROUP BY site_id, incident
HAVING count(DISTINCT producer_id) >= 2
