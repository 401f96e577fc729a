SELECT arrival_no, producer_id, channel, n_prior + 1 AS n,
    CASE WHEN bool_and(isfinite(entry)) OVER so_far THEN avg(entry) OVER so_far END AS mean,
    CASE WHEN bool_and(isfinite(entry)) OVER so_far
        THEN n * var_pop(entry) FILTER (isfinite(entry)) OVER so_far
    END AS m2
FROM ({{scored_archive}})
WINDOW so_far AS (PARTITION BY series_key ORDER BY place)
