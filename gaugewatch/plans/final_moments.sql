-- Aggregates over one scored series: what the detector holds after its last row.
count(*) AS n,
CASE WHEN bool_and(isfinite(entry)) THEN avg(entry) END AS mean,
CASE WHEN bool_and(isfinite(entry)) THEN count(*) * var_pop(entry) FILTER (isfinite(entry)) END AS m2
