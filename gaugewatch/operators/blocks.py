"""Split series that are too long for one task into consecutive blocks.

Long series and their block boundaries are identified from a sample of the rows. The sample only affects how work is
distributed: every row is processed, and results do not depend on where the boundaries fall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions.evaluation import prevent_inlining
from gaugewatch.session import cores
from gaugewatch.sources.folders import materialize

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.gaugewatch.blockRows"

# A series is long if it exceeds the number of rows per core, clamped to these limits. Below the minimum, splitting
# costs more than it saves; the maximum keeps a series within a task's memory.
MIN_LONG_SERIES = 200_000
MAX_SHORT_SERIES = 4_000_000
BLOCKS_PER_SHARE = 4
# Caps the number of broadcast boundaries, and therefore per-block summaries. Past this limit, block size grows instead.
MAX_BOUNDARIES = 1_000_000

_BLOCKS_PER_SERIES = 1 << 32
_SAMPLES_PER_BLOCK = 32
_SMALL_INPUT_BYTES = 8 << 20
# Spark adds the partition index to the seed, so independent samples need seeds that are far apart.
_SECOND_SEED = 1 << 40


def sort_key(order_cols: Sequence[str]) -> Column:
    """Build a struct that sorts by ``order_cols``, each ascending with nulls last."""
    fields = [field for name in order_cols for field in (F.isnull(name), F.col(name))]
    return F.struct(*(field.alias(f"p{index}") for index, field in enumerate(fields)))


def block_index() -> Column:
    """Return the zero-based index of a row's block within its series."""
    return F.zeroifnull(F.col(BLOCK_COLUMN) % _BLOCKS_PER_SERIES)


def series_index() -> Column:
    """Return an ID shared by all blocks of the same long series."""
    return F.col(BLOCK_COLUMN) - block_index()


def assign_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK_COLUMN`` if any series is long; otherwise return the input unchanged.

    Block IDs increase within a long series and are unique across series. Rows of short series get null.
    """
    boundary_info = _find_block_boundaries(df, keys, order_cols)
    if boundary_info is None:
        return df
    boundaries_df, search_depth = boundary_info
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_series.k{index}"))
        for index, key in enumerate(keys)
    ]
    df = df.join(F.broadcast(boundaries_df), join_condition, "left")
    df = df.withColumns(
        {
            "_position": F.when(F.isnotnull("_cuts"), sort_key(order_cols)),
            "_passed": F.lit(0),
        }
    )
    block_offset = F.col("_passed")
    # Unroll the binary search so that it stays inside generated code.
    for bit in reversed(range(search_depth)):
        reached_boundary = F.get("_cuts", block_offset + ((1 << bit) - 1)) <= F.col(
            "_position"
        )
        df = df.withColumn(
            "_passed",
            F.when(reached_boundary, block_offset + (1 << bit)).otherwise(block_offset),
        )
    # Prevent predicate pushdown: a filter on the block ID would triple in size at every search step.
    df = df.withColumn(
        BLOCK_COLUMN, prevent_inlining(F.col("_first_block") + block_offset)
    )
    return df.drop("_series", "_cuts", "_first_block", "_position", "_passed")


def _find_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return the block boundaries of long series and the binary search depth, or None if no series is long."""
    spark = df.sparkSession
    block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, "0"))
    if not block_rows and estimated_bytes(df) <= _SMALL_INPUT_BYTES:
        return None

    fraction = min(
        1.0, _SAMPLES_PER_BLOCK / (block_rows or MIN_LONG_SERIES / BLOCKS_PER_SHARE)
    )
    series_key = F.struct(
        *(F.col(key).alias(f"k{index}") for index, key in enumerate(keys))
    )
    sample_df = materialize(
        df.sample(fraction, seed=0).select(
            series_key.alias("_series"), sort_key(order_cols).alias("_position")
        )
    )
    sample_count, max_series_count = (
        sample_df.groupBy("_series").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not sample_count:
        return None

    rows_per_core = min(
        MAX_SHORT_SERIES, max(MIN_LONG_SERIES, sample_count / fraction / cores(spark))
    )
    if max_series_count <= fraction * (block_rows or rows_per_core):
        return None
    stride = max(
        round(fraction * (block_rows or rows_per_core / BLOCKS_PER_SHARE)),
        2 * sample_count // MAX_BOUNDARIES + 1,
    )
    return (
        _boundaries_from_sample(sample_df, stride),
        (2 * max_series_count // stride).bit_length(),
    )


def _boundaries_from_sample(sample_df: DataFrame, stride: int) -> DataFrame:
    """For each series with over ``stride`` sampled rows, return the sorted start positions of blocks after the first."""
    if stride > _SAMPLES_PER_BLOCK:
        sample_df = sample_df.sample(_SAMPLES_PER_BLOCK / stride, seed=_SECOND_SEED)
        stride = _SAMPLES_PER_BLOCK
    rank = F.row_number().over(Window.partitionBy("_series").orderBy("_position")) - 1
    boundaries_df = sample_df.withColumn("_rank", rank).where(
        (F.col("_rank") > 0) & (F.col("_rank") % stride == 0)
    )
    # One partition is enough: the stride leaves at most about half of ``MAX_BOUNDARIES`` rows.
    by_series = boundaries_df.repartition(1).groupBy("_series")
    boundary_lists_df = by_series.agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )
    return materialize(
        boundary_lists_df.withColumn(
            "_first_block", F.monotonically_increasing_id() * _BLOCKS_PER_SERIES
        )
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
