"""Cumulative aggregations over a series that can be computed block by block; see ``Series``."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugewatch.functions import moments


class Fold(ABC):
    """Base class for cumulative aggregations within and across blocks. Null values are ignored."""

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions to evaluate over a window of rows."""

    def result(self, *aggregates: Column) -> Column:
        """Build the final value from the results of ``aggregates``."""
        return aggregates[0]

    def summary(self, sort_key: Column, reverse: bool) -> Column:
        """Summarise a whole block with a plain aggregate that needs no sort."""
        return self.result(*self.aggregates())

    def across(
        self, blocks_df: DataFrame, summary_col: str, preceding_window: WindowSpec
    ) -> DataFrame:
        """Replace each block's summary in ``summary_col`` with the aggregate over all preceding blocks."""
        return blocks_df.withColumn(
            summary_col, type(self)(summary_col).aggregates()[0].over(preceding_window)
        )

    @abstractmethod
    def combine(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of two adjacent row ranges; either may be null."""


class Sum(Fold):
    """The sum of the values; 0 if there are none."""

    def aggregates(self) -> list[Column]:
        return [F.sum(self.value)]

    def result(self, *aggregates: Column) -> Column:
        return F.zeroifnull(aggregates[0])

    def combine(self, earlier: Column, later: Column) -> Column:
        return F.zeroifnull(earlier) + F.zeroifnull(later)


class Max(Fold):
    """The maximum value."""

    def aggregates(self) -> list[Column]:
        return [F.max(self.value)]

    def combine(self, earlier: Column, later: Column) -> Column:
        return F.greatest(earlier, later)


class Nearest(Fold):
    """The non-null value closest to the current row."""

    def aggregates(self) -> list[Column]:
        return [F.last(self.value, ignorenulls=True)]

    def summary(self, sort_key: Column, reverse: bool) -> Column:
        agg_func = F.min_by if reverse else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def combine(self, earlier: Column, later: Column) -> Column:
        return F.coalesce(later, earlier)


class Farthest(Fold):
    """The non-null value farthest from the current row."""

    def aggregates(self) -> list[Column]:
        return [F.first(self.value, ignorenulls=True)]

    def summary(self, sort_key: Column, reverse: bool) -> Column:
        return Nearest(self.value).summary(sort_key, not reverse)

    def combine(self, earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier, later)


class Moments(Fold):
    """The count, mean and sum of squared deviations of the values."""

    def aggregates(self) -> list[Column]:
        return moments.moment_aggregates(self.value)

    def result(self, *aggregates: Column) -> Column:
        return moments.from_aggregates(*aggregates)

    def across(
        self, blocks_df: DataFrame, summary_col: str, preceding_window: WindowSpec
    ) -> DataFrame:
        return merge_earlier_moments(blocks_df, summary_col, preceding_window)

    def combine(self, earlier: Column, later: Column) -> Column:
        return moments.merge(earlier, later)


def count() -> Fold:
    """Return a fold that counts rows."""
    return Sum(F.lit(1))


def merge_earlier_moments(
    df: DataFrame, moments_col: str, window: WindowSpec
) -> DataFrame:
    """Replace ``moments_col`` with the merged moments of all preceding rows in an ordered window.

    Means are centred on the first mean, and ``m2`` is a sum of non-negative increments. This avoids catastrophic
    cancellation even for large values with low variance.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, mean, m2 = (F.col(moments_col)[field] for field in ("n", "mean", "m2"))
    origin = F.col("_origin")
    n_prior = F.zeroifnull(F.col("_n"))
    prior_mean_offset = F.try_divide(F.col("_sum"), n_prior)
    delta = mean - origin - prior_mean_offset
    m2_increment = m2 + F.zeroifnull(
        F.try_divide(delta * delta * n * n_prior, n + n_prior)
    )
    return (
        df.withColumn("_origin", F.first(mean, ignorenulls=True).over(running_window))
        .withColumns(
            {
                "_n": F.sum(n).over(preceding_window),
                "_sum": F.sum(n * (mean - origin)).over(preceding_window),
            }
        )
        .withColumn(
            moments_col,
            moments.moments(
                n_prior,
                origin + prior_mean_offset,
                F.sum(m2_increment).over(preceding_window),
            ),
        )
        .drop("_origin", "_n", "_sum")
    )
