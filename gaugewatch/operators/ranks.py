"""Exact order statistics, computed from ranks because Spark's ``median`` holds an entire group in one buffer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.operators.folds import count
from gaugewatch.operators.series import Series


def with_rank(series: Series) -> Series:
    """Add each row's 1-based ``rank`` within its series, and the ``size`` of the series."""
    return series.through(rank=count()).totals(size=F.lit(1))


def percentile_from_ranks(value: str, percentile: int) -> Column:
    """Return an aggregate for the nearest-rank ``percentile`` (0-100) of rows already ranked by ``value``."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("size") * percentile, F.col(value))
    )


def with_median(series: Series, output_column: str) -> Series:
    """Add the median of the series' first sort column, along with the columns from ``with_rank``."""
    return with_rank(series).totals(
        **{output_column: _median_contribution(series.order[0])}
    )


def medians(
    df: DataFrame, keys: Sequence[str], value: str, id_column: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per group, averaging the two middle values in even-sized groups."""
    ranked = with_rank(
        Series.of(df.select(*keys, value, id_column), keys, [value, id_column])
    ).rows
    return ranked.groupBy(*keys).agg(F.sum(_median_contribution(value)).alias("median"))


def _median_contribution(value: str) -> Column:
    centre_offset = F.abs(2 * F.col("rank") - F.col("size") - 1)
    return F.when(centre_offset <= 1, F.col(value) / (centre_offset + 1))
