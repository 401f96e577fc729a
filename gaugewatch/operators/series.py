"""Skew-tolerant window functions over keyed series.

``Window.partitionBy(key)`` sends each key to one task. ``Series`` splits long series into blocks, evaluates the window
within each block, and merges in the other blocks' contribution from a table with one summary row per block. Chained
steps share one full shuffle; only rows of long series are reread to compute the summaries. If no series needs
splitting, the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugewatch.functions.evaluation import prevent_inlining
from gaugewatch.operators.blocks import (
    BLOCK_COLUMN,
    assign_blocks,
    block_index,
    sort_key,
    series_index,
)
from gaugewatch.operators.folds import Fold, Nearest, Sum
from gaugewatch.operators.joins import lookup_join
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import materialize


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls last.

    Rows that tie in ``order`` stay in the same block, so its last column should be a unique tiebreaker.

    For example, to add the previous value to each reading::

        Series.of(readings, ["producer_id"], ["arrival_no"]).before(previous=Nearest("reading_value")).rows
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Create a ``Series``. Large inputs are read more than once, so materialize expensive ones first."""
        frame = assign_blocks(df, keys, order)
        return cls(frame, tuple(keys), tuple(order), is_split=frame is not df)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal block column."""
        return self.frame.drop(BLOCK_COLUMN) if self.is_split else self.frame

    def short(self) -> "Series":
        """Return the series that fit in a single task."""
        if not self.is_split:
            return self
        return replace(
            self,
            frame=self.frame.where(F.isnull(BLOCK_COLUMN)).drop(BLOCK_COLUMN),
            is_split=False,
        )

    def long(self) -> "Series":
        """Return the series that were split into blocks."""
        return self.where(F.isnotnull(BLOCK_COLUMN) if self.is_split else F.lit(False))

    def reordered(self, order: Sequence[str]) -> "Series":
        """Return the same series with a different sort order."""
        if self.is_split:
            return Series.of(materialize(self.rows), self.keys, order)
        return replace(self, order=tuple(order))

    def where(self, condition: Column) -> "Series":
        """Filter rows by a condition."""
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns computed from row-level expressions."""
        return replace(self, frame=self.frame.withColumns(columns))

    def drop(self, *names: str) -> "Series":
        """Drop columns."""
        return replace(self, frame=self.frame.drop(*names))

    def joined(self, lookup_df: DataFrame) -> "Series":
        """Join a lookup table that has some or all of the keys and at most one row per series."""
        return replace(
            self,
            frame=lookup_join(
                self.frame,
                lookup_df,
                [key for key in self.keys if key in lookup_df.columns],
            ),
        )

    def pin(self, name: str) -> "Series":
        """Prevent Catalyst from inlining a window column's expression (large when split) into downstream filters."""
        return (
            replace(self, frame=self.frame.withColumn(name, prevent_inlining(name)))
            if self.is_split
            else self
        )

    def number_blocks(self, name: str) -> "Series":
        """Add the zero-based index of each row's block within its series. Each block fits in a single task."""
        return self.with_columns(
            **{name: block_index() if self.is_split else F.lit(0).cast("bigint")}
        )

    def mark_first(self, name: str) -> "Series":
        """Add a column that is true for the first row of each series."""
        is_first = F.row_number().over(self._window()) == 1
        if self.is_split:
            is_first &= block_index() == 0
        return self.with_columns(**{name: is_first})

    def before(self, **folds: Fold) -> "Series":
        """Add running aggregates over the preceding rows of each series, excluding the current row."""
        return self._scan(folds, last_row=-1, backwards=False)

    def through(self, **folds: Fold) -> "Series":
        """Add running aggregates over the preceding rows of each series and the current row."""
        return self._scan(folds, last_row=Window.currentRow, backwards=False)

    def after(self, **folds: Fold) -> "Series":
        """Add running aggregates over the following rows of each series, excluding the current row."""
        return self._scan(folds, last_row=-1, backwards=True)

    def totals(self, **values: Column) -> "Series":
        """Add columns with each value's sum over the whole series."""
        block_window = Window.partitionBy(*self._block_keys)
        block_sums = {
            name: F.sum(value).over(block_window) for name, value in values.items()
        }
        if not self.is_split:
            return self.with_columns(**block_sums)
        sums = self._summaries({name: F.sum(value) for name, value in values.items()})
        sums = sums.withColumns(
            {
                name: F.sum(name).over(Window.partitionBy(series_index()))
                for name in values
            }
        )
        series_sums = {
            name: F.coalesce(F.col("_carry")[name], F.col(name)) for name in values
        }
        return self.with_columns(**block_sums)._with_carry(sums, series_sums)

    def neighbours(
        self, value: Column, count: int, lag_col: str, lead_col: str | None = None
    ) -> "Series":
        """Add arrays of the values of up to ``count`` preceding and, optionally, following rows, nearest first."""
        window = self._window()
        offsets = range(1, count + 1)
        row_no = F.row_number().over(window)
        arrays = {
            lag_col: F.slice(
                F.array(*(F.lag(value, n).over(window) for n in offsets)), 1, row_no - 1
            )
        }
        if lead_col:
            block_size = F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            leads = F.array(*(F.lead(value, n).over(window) for n in offsets))
            arrays[lead_col] = F.slice(leads, 1, block_size.cast("int") - row_no)
        per_block = self.with_columns(**arrays)
        if not self.is_split:
            return per_block

        # Later blocks only need a block's last row and its lag values; earlier ones, its first row and its lead values.
        edges = {
            name: Nearest(F.array_prepend(name, value)).summary(
                self._position, name == lead_col
            )
            for name in arrays
        }
        adjacent_edges = {
            name: F.collect_list(name).over(
                self._block_order(name == lead_col).rowsBetween(-count, -1)
            )
            for name in arrays
        }
        carry = per_block._summaries(edges).withColumns(
            {
                name: F.slice(F.flatten(F.reverse(blocks)), 1, count)
                for name, blocks in adjacent_edges.items()
            }
        )
        merged = {
            name: F.slice(F.concat(name, F.col("_carry")[name]), 1, count)
            for name in arrays
        }
        return per_block._with_carry(
            carry, {name: F.coalesce(array, name) for name, array in merged.items()}
        )

    def number_runs(self, name: str, value: Column) -> "Series":
        """Number runs of consecutive equal values (gaps and islands) from 1, using null-safe equality."""
        value_struct = F.struct(value.alias("value"))
        is_run_start = ~F.col("_previous").eqNullSafe(value_struct)
        return (
            self.before(_previous=Nearest(value_struct))
            .through(**{name: Sum(is_run_start.cast("int"))})
            .drop("_previous")
        )

    def packed(self, name: str) -> DataFrame:
        """Return one row per block: keys, ``block_no`` and a sorted array of rows. Sort columns must not be null."""
        value_cols = [
            column
            for column in self.rows.columns
            if column not in (*self.keys, *self.order)
        ]
        df = self.number_blocks("block_no").rows
        block_keys = (*self.keys, "block_no")
        # Map-side aggregation would not shrink the shuffle, and downstream work is expensive per byte, so keep full
        # parallelism.
        blocks = df.repartition(shuffle_tasks(df.sparkSession), *block_keys).groupBy(
            *block_keys
        )
        return blocks.agg(
            F.sort_array(F.collect_list(F.struct(*self.order, *value_cols))).alias(name)
        )

    def _scan(self, folds: dict[str, Fold], last_row: int, backwards: bool) -> "Series":
        window = self._window(backwards).rowsBetween(
            Window.unboundedPreceding, last_row
        )
        temp_cols, results = {}, {}
        for name, fold in folds.items():
            fold_cols = {
                f"_{name}_{index}": agg.over(window)
                for index, agg in enumerate(fold.aggregates())
            }
            temp_cols.update(fold_cols)
            results[name] = fold.result(*map(F.col, fold_cols))
        per_block = (
            self.with_columns(**temp_cols).with_columns(**results).drop(*temp_cols)
        )
        if not self.is_split:
            return per_block

        carry = self._summaries(
            {
                name: fold.summary(self._position, backwards)
                for name, fold in folds.items()
            }
        )
        preceding_blocks = self._block_order(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for name, fold in folds.items():
            carry = fold.across(carry, name, preceding_blocks)
        combined = {
            name: fold.combine(F.col("_carry")[name], F.col(name))
            for name, fold in folds.items()
        }
        return per_block._with_carry(carry, combined)

    def _summaries(self, aggregates: dict[str, Column]) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.long().frame.groupBy(BLOCK_COLUMN).agg(*agg_exprs)

    def _with_carry(
        self, block_summaries: DataFrame, columns: dict[str, Column]
    ) -> "Series":
        """Join each block's row of ``block_summaries`` as the temporary struct ``_carry``, then compute ``columns``."""
        carry = materialize(
            block_summaries.select(BLOCK_COLUMN, F.struct(*columns).alias("_carry"))
        )
        # Safe to broadcast: there is one small row per block, and ``MAX_BOUNDARIES`` caps the number of blocks.
        joined = self.frame.join(F.broadcast(carry), BLOCK_COLUMN, "left").withColumns(
            columns
        )
        return replace(self, frame=joined.drop("_carry"))

    @property
    def _block_keys(self) -> tuple[str, ...]:
        return (*self.keys, BLOCK_COLUMN) if self.is_split else self.keys

    def _window(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc_nulls_first if backwards else F.asc_nulls_last
        return Window.partitionBy(*self._block_keys).orderBy(
            *map(direction, self.order)
        )

    @property
    def _position(self) -> Column:
        return sort_key(self.order)

    @staticmethod
    def _block_order(backwards: bool) -> WindowSpec:
        return Window.partitionBy(series_index()).orderBy(
            F.desc(BLOCK_COLUMN) if backwards else F.asc(BLOCK_COLUMN)
        )
