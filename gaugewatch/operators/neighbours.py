"""Approximate nearest neighbour search over daily profiles, using shifted space-filling curves (Liao et al., 2001).

Profiles are sorted along several randomly rotated and shifted Z-order curves, and each is compared with a short
segment of each curve. The cost is linear, and range partitioning avoids skew even when the profiles are clustered.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.times import DAY, HOUR, slot_of_day, utc_date
from gaugewatch.operators.readings import filter_power_use
from gaugewatch.sources.folders import materialize
from gaugewatch.sources.replay import sort_across_partitions

DAY_PART = 4 * HOUR
PARTS_PER_DAY = DAY // DAY_PART

_MATCH_SCHEMA = "producer_id string, profile_date date, neighbour_id string, neighbour_date date, distance double"
# The curves span this multiple of the median profile magnitude in 2**32 steps per axis; profiles outside are clipped.
_REACH = 4096


def day_profiles(readings: DataFrame) -> DataFrame:
    """Compute the mean power use in each four-hour slot per device and UTC date, dropping days with an empty slot."""
    slot = slot_of_day("measured_at", DAY_PART)
    means = [
        F.avg(F.when(slot == index, F.col("reading_value")))
        for index in range(PARTS_PER_DAY)
    ]
    by_device_day = filter_power_use(readings).groupBy(
        "producer_id", utc_date("measured_at").alias("profile_date")
    )
    return by_device_day.agg(F.array(*means).alias("profile")).where(
        F.forall("profile", F.isnotnull)
    )


def find_nearest_neighbours(
    profiles: DataFrame, curves: int = 6, stretch: int = 256, seed: int = 0
) -> DataFrame:
    """Find each profile's approximate nearest neighbour from another device, with the exact ``distance`` to it.

    More ``curves`` improve accuracy. ``stretch`` is the target number of profiles per curve segment.
    """
    profiles = materialize(profiles)
    row = F.struct("producer_id", "profile_date", "profile")
    magnitude = F.nullif(F.array_max(F.transform("profile", F.abs)), F.lit(0))
    median_magnitude, first, last = profiles.agg(
        F.percentile_approx(magnitude, 0.5), F.min(row), F.max(row)
    ).first()
    if first is None or first.producer_id == last.producer_id:
        return profiles.sparkSession.createDataFrame([], _MATCH_SCHEMA)

    # Add profiles from two different devices to every segment, so each profile has a candidate from another device.
    anchors = pd.DataFrame([first.asDict(), last.asDict()])
    project = partial(
        _project_onto_curves,
        curves=curves,
        reach=_REACH * (median_magnitude or 1.0),
        seed=seed,
    )
    projected = profiles.mapInPandas(
        project, f"{profiles.schema.toDDL()}, curve int, place binary"
    )
    z_ordered = sort_across_partitions(
        projected, ["curve", "place", "profile_date", "producer_id"]
    ).select(*profiles.columns)
    matches = z_ordered.mapInPandas(
        partial(_match_curve_segments, stretch=stretch, anchors=anchors), _MATCH_SCHEMA
    )
    nearest = F.min(F.struct("distance", "neighbour_id", "neighbour_date"))
    best_matches = matches.groupBy("producer_id", "profile_date").agg(
        nearest.alias("best")
    )
    return best_matches.select(
        "producer_id",
        "profile_date",
        "best.neighbour_id",
        "best.neighbour_date",
        "best.distance",
    )


def _project_onto_curves(
    batches: Iterator[pd.DataFrame], curves: int, reach: float, seed: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        points = np.stack(batch["profile"])
        n_points, n_dims = points.shape
        for curve in range(curves):
            rng = np.random.default_rng([seed, curve])
            rotation, _ = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))
            normalized = points @ rotation / (reach * 2 ** rng.uniform()) + rng.uniform(
                0.25, 0.75, n_dims
            )
            quantized = (
                np.clip(np.nan_to_num(normalized), 0, 1) * (2**32 - 1)
            ).astype(">u4")
            bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
                n_points, n_dims, 32
            )
            interleaved = np.packbits(
                bits.transpose(0, 2, 1).reshape(n_points, -1), axis=1
            )
            yield batch.assign(curve=curve, place=list(map(bytes, interleaved)))


def _match_curve_segments(
    batches: Iterator[pd.DataFrame], stretch: int, anchors: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        candidates = pd.concat([batch, anchors], ignore_index=True)
        points, devices = (
            np.stack(candidates["profile"]),
            pd.factorize(candidates["producer_id"])[0],
        )
        batch_idx, anchor_idx = np.split(np.arange(len(candidates)), [len(batch)])
        segments = np.array_split(batch_idx, max(1, len(batch_idx) // stretch))
        nearest_idx = np.concatenate(
            [
                _find_nearest_candidates(
                    points, devices, idx, np.append(idx, anchor_idx)
                )
                for idx in segments
            ]
        )
        yield batch.drop(columns="profile").assign(
            neighbour_id=candidates["producer_id"].to_numpy()[nearest_idx],
            neighbour_date=candidates["profile_date"].to_numpy()[nearest_idx],
            distance=np.linalg.norm(points[batch_idx] - points[nearest_idx], axis=1),
        )


def _find_nearest_candidates(
    points: np.ndarray,
    devices: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Return, for each query point, the index of the nearest candidate from another device."""
    squared_distances = sum(
        np.square(axis[query_idx, None] - axis[candidate_idx]) for axis in points.T
    )
    same_device = devices[query_idx, None] == devices[candidate_idx]
    return candidate_idx[
        np.where(
            same_device, np.inf, np.fmin(squared_distances, np.finfo(float).max)
        ).argmin(axis=1)
    ]
