WITH verdicts AS (
    SELECT arrival_no, bool_or(is_fault) AS fault FROM reading_reviews GROUP BY arrival_no
), trials AS (
    SELECT channel, fault, score, unnest([2, 3, 4, 5, 6, 8]) AS threshold
    FROM ({{scored_archive}}) LEFT JOIN verdicts USING (arrival_no)
)
SELECT channel, threshold, count(*) FILTER (alert) AS flagged,
    count(*) FILTER (alert AND fault) AS true_alerts,
    count(*) FILTER (alert AND NOT fault) AS false_alerts,
    count(*) FILTER (fault AND NOT alert) AS missed_faults,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed_faults, 0) AS fault_recall
FROM (SELECT *, round(score, 9) >= threshold AND NOT isnan(score) AS alert FROM trials)
GROUP BY channel, threshold
