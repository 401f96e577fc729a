-- The detector's rule over a table "series" with the columns series_key, place and x.
WITH entered AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY series_key ORDER BY place) = 1 THEN 0 ELSE x END AS entry
    FROM series
), history AS (
    SELECT *,
        count(*) OVER earlier AS n_prior,
        bool_and(isfinite(entry)) OVER earlier AS sound,
        CASE WHEN sound THEN avg(entry) FILTER (isfinite(entry)) OVER earlier END AS mean_prior,
        CASE WHEN sound THEN stddev_pop(entry) FILTER (isfinite(entry)) OVER earlier END AS stddev_prior
    FROM entered
    WINDOW earlier AS (PARTITION BY series_key ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE WHEN n_prior = 0 THEN 0 WHEN sound THEN abs(x - mean_prior) / stddev_prior ELSE 'NaN'::DOUBLE END AS score,
    score >= 4 AND NOT isnan(score) AS is_outlier
FROM history
