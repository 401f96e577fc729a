"""Unpivot wide measurement rows, with one string column per channel, into one numeric value per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import finite_or_null, parse_cell
from gaugewatch.sources.wide_csv import WideCsv


def channel_list(text: str) -> list[str]:
    """Parse a comma-separated list into trimmed, deduplicated channel names."""
    return list(dict.fromkeys(filter(None, map(str.strip, text.split(",")))))


def choose_channels(available: Sequence[str], requested: str | None) -> list[str]:
    """Return the requested channels that are available (case-sensitive), or all channels if ``requested`` is None."""
    if requested is None:
        return list(available)
    return [name for name in channel_list(requested) if name in available]


def unpivot_channels(
    wide_df: DataFrame, id_cols: Sequence[str], channels: str | None = None
) -> DataFrame:
    """Unpivot a batch or streaming DataFrame to one row per cell, with ``id_cols``, ``channel`` and ``cell``.

    ``channels`` is a comma-separated list; unknown names are ignored. It defaults to all non-ID columns.
    """
    channel_cols = choose_channels(
        [name for name in wide_df.columns if name not in id_cols], channels
    )
    # Alias columns by position, since names may contain dots or differ only in case.
    aliases = {
        name: name if name in id_cols else f"_c{index}"
        for index, name in enumerate(wide_df.columns)
    }
    pairs = [
        F.struct(F.lit(name), F.col(aliases[name]).cast("string"))
        for name in channel_cols
    ]
    cells = F.array(
        *(pair.cast("struct<channel:string,cell:string>") for pair in pairs)
    )
    return wide_df.toDF(*aliases.values()).select(
        *id_cols, F.inline(cells.cast("array<struct<channel:string,cell:string>>"))
    )


def keep_numeric(cells_df: DataFrame, value_col: str = "reading_value") -> DataFrame:
    """Replace ``cell`` with its parsed number in ``value_col``, dropping missing and non-numeric cells."""
    return (
        cells_df.withColumn(value_col, parse_cell(F.col("cell")))
        .where(F.isnotnull(value_col))
        .drop("cell")
    )


def finite_measurements(
    wide_df: DataFrame, id_cols: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Parse each channel column to a finite number or null, then deduplicate the rows."""
    parsed_cols = [
        finite_or_null(parse_cell(F.col(name))).alias(name) for name in channels
    ]
    return wide_df.select(*id_cols, *parsed_cols).distinct()


def profile_channels(csv: WideCsv, file_key: Column | None = None) -> DataFrame:
    """Compute the file count, numeric, missing and rejected cell counts, and value range for each header name.

    ``file_key`` identifies distinct files and defaults to the file path.
    """
    file_key = F.col("file") if file_key is None else file_key
    number = F.col("number")
    cells_df = csv.cells().withColumn("number", parse_cell(F.col("cell")))
    counts = {
        "numeric_cells": F.count(number),
        "missing_cells": F.count_if(F.isnull("cell")),
        "rejected_cells": F.count("cell") - F.count(number),
    }
    channel_stats_df = cells_df.groupBy("channel").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(finite_or_null(number)).alias("min_value"),
        F.max(finite_or_null(number)).alias("max_value"),
    )
    file_channels_df = csv.headers.select(
        file_key.alias("_file"), F.explode("names").alias("channel")
    )
    file_counts_df = file_channels_df.groupBy("channel").agg(
        F.count_distinct("_file").alias("files")
    )
    return file_counts_df.join(channel_stats_df, "channel", "left").fillna(
        0, list(counts)
    )
