"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions.draws import uniform
from gaugewatch.sources.folders import materialize_to_parquet

MAX_BROADCAST_BYTES = 16 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if a materialized table of fixed-width rows is small enough. Triggers a count."""
    return F.broadcast(df) if df.count() * row_bytes <= MAX_BROADCAST_BYTES else df


def bounded_sample(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by key hash. A pre-filter limits the sort to about twice that many rows."""
    sample_key = uniform("sample", key_col)
    return (
        df.where(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``number``, a zero-based global row number. Only per-partition counts are shuffled to a single task."""
    partitioned = materialize_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_first"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_first") + local_index).alias("number")
    )


def wrap_with_unique_ids(documents: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct, keyed by a unique, non-null ``doc_id`` that preserves id order.

    Ids that are already unique and non-null are reused. Otherwise the rows are renumbered, with null ids last.
    """
    wrapped = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    if wrapped.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return wrapped
    numbered = with_row_number(
        wrapped, F.asc_nulls_last("doc_id"), F.xxhash64(F.to_json("row"))
    )
    return materialize_to_parquet(
        numbered.select(F.col("number").alias("doc_id"), "row")
    )
