WITH series AS (
    SELECT *, o_custkey AS series_key, o_totalprice AS x,
        row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey) AS place
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL
)
SELECT o_orderkey, o_custkey, o_totalprice, n_prior, score, is_outlier FROM ({{scored_series}})
