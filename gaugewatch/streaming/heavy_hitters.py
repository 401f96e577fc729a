"""Detect each channel's heavy-hitter devices using a fixed number of counters per channel.

Uses the summary of Misra and Gries (1982), merged as in Agarwal et al. (2012): each task summarizes its own partition,
and only the summaries are shuffled. With ``k`` counters a count is never overestimated, and is underestimated by at
most ``n / (k + 1)``, regardless of row order.
"""

import math
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gaugewatch.operators.readings import filter_with_device

_SUMMARY_STATE_SCHEMA = (
    "channel_readings bigint, devices array<string>, counts array<bigint>"
)
SUMMARY_SCHEMA = f"channel string, {_SUMMARY_STATE_SCHEMA}"

DEFAULT_ERROR = 0.0025


def channel_summaries(readings: DataFrame, error: float = DEFAULT_ERROR) -> DataFrame:
    """Return an update stream of per-channel summaries, accurate to within ``error`` times the channel's row count."""
    counters = math.ceil(1 / error)
    rows = filter_with_device(readings).select("channel", "producer_id")
    partial_summaries = rows.mapInPandas(
        partial(_summarize_partition, counters=counters), SUMMARY_SCHEMA
    )
    return partial_summaries.groupBy("channel").applyInPandasWithState(
        partial(_merge_into_state, counters=counters),
        SUMMARY_SCHEMA,
        _SUMMARY_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def heavy_devices(
    summaries: DataFrame, min_share: float = 0.01, error: float = DEFAULT_ERROR
) -> DataFrame:
    """Return every device with at least ``min_share`` of a channel's rows, and none below ``min_share - error``."""
    counters = F.arrays_zip(
        F.col("devices").alias("producer_id"), F.col("counts").alias("approx_readings")
    )
    devices = summaries.select("channel", "channel_readings", F.inline(counters))
    heavy_hitters = devices.where(
        F.col("approx_readings") >= (min_share - error) * F.col("channel_readings")
    )
    return heavy_hitters.select(
        "channel", "producer_id", "channel_readings", "approx_readings"
    )


def _merge_counts(partial_counts: list[pd.Series], counters: int) -> pd.Series:
    """Sum the counts per device, then decrement them all until at most ``counters`` remain positive."""
    counts = pd.concat(partial_counts).groupby(level=0, sort=False).sum()
    if len(counts) > counters:
        counts -= counts.nlargest(counters + 1).iloc[-1]
    return counts[counts > 0]


def _summary_row(channel: str, total: int, counts: pd.Series) -> pd.DataFrame:
    row = {
        "channel": channel,
        "channel_readings": total,
        "devices": counts.index.tolist(),
        "counts": counts.tolist(),
    }
    return pd.DataFrame([row])


def _summarize_partition(
    chunks: Iterator[pd.DataFrame], counters: int
) -> Iterator[pd.DataFrame]:
    summaries: dict[str, tuple[int, pd.Series]] = {}
    for chunk in chunks:
        for channel, devices in chunk.groupby("channel", sort=False)["producer_id"]:
            total, counts = summaries.get(channel, (0, pd.Series(dtype="int64")))
            summaries[channel] = total + len(devices), _merge_counts(
                [counts, devices.value_counts(sort=False)], counters
            )
    for channel, (total, counts) in summaries.items():
        yield _summary_row(channel, total, counts)


def _merge_into_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, counters: int
) -> Iterator[pd.DataFrame]:
    total, devices, stored_counts = state.get if state.exists else (0, [], [])
    counts = pd.Series(stored_counts, index=devices, dtype="int64")
    for chunk in chunks:
        total += int(chunk["channel_readings"].sum())
        partial_counts = [
            pd.Series(row.counts, index=row.devices, dtype="int64")
            for row in chunk.itertuples()
        ]
        counts = _merge_counts([counts, *partial_counts], counters)
    state.update((total, counts.index.tolist(), counts.tolist()))
    yield _summary_row(key[0], total, counts)
