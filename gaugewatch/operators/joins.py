"""Join helpers that handle tables of any size and heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugewatch.sources.folders import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_INLINE_ROWS = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per key, such as an aggregate of ``df``.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions. However, skew join
    optimisation is skipped when the join shares its shuffle with an aggregate or window on the same keys. Packing the
    join keys into a struct forces a separate shuffle for the join.
    """
    keyed_lookup_df = lookup_df.withColumn("_keys", F.struct(*join_keys)).drop(
        *join_keys
    )
    return (
        df.withColumn("_keys", F.struct(*join_keys))
        .join(keyed_lookup_df, "_keys", how)
        .drop("_keys")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its row count is within the limit. Assumes narrow rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def fan_out(
    df: DataFrame, variants_df: DataFrame, max_inline: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join a batch or streaming DataFrame with ``variants_df``.

    Up to ``max_inline`` variants are inlined as literals to avoid a shuffle. Larger sets are hashed into buckets of
    about that size, and each input row is replicated per bucket and joined on the bucket number.
    """
    variant_rows = variants_df.limit(max_inline + 1).collect()
    if len(variant_rows) <= max_inline:
        schema = variants_df.schema.toNullable()
        variant_array = F.array(
            *(F.struct(*map(F.lit, row)).cast(schema) for row in variant_rows)
        ).cast(ArrayType(schema))
        return df.select("*", F.inline(variant_array))
    n_buckets = variants_df.count() // max_inline + 1
    bucketed_df = variants_df.withColumn(
        "_pack", F.pmod(F.hash(*variants_df.columns), F.lit(n_buckets))
    )
    replicated_df = df.withColumn(
        "_pack", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return replicated_df.join(bucketed_df, "_pack").drop("_pack")
