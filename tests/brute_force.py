"""Brute-force reference implementations for results that plain SQL cannot express. Series are lists of row dicts."""

import datetime
import itertools
import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def usable(row: dict) -> bool:
    return row["producer_id"] is not None and math.isfinite(row["reading_value"])


def timed(row: dict) -> bool:
    return usable(row) and row["measured_at"] is not None


def power_use(row: dict) -> bool:
    return timed(row) and row["channel"] == "use"


def group_rows(
    rows: Iterable[dict], *keys: str, order: tuple[str, ...] = ()
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def load_series(
    data_dir: str, predicate: Callable[[dict], bool], *order: str
) -> Iterable[tuple[tuple, list[dict]]]:
    rows = filter(predicate, table(data_dir, "sensor_readings"))
    return group_rows(
        rows, "producer_id", "channel", order=(*order, "arrival_no")
    ).items()


def values_of(rows: list[dict]) -> list[float]:
    return [row["reading_value"] for row in rows]


def detector_scores(values: list[float]) -> list[float]:
    history = np.array([0.0, *values[1:]])
    with np.errstate(all="ignore"):
        z_scores = [
            abs(values[n] - history[:n].mean()) / history[:n].std()
            for n in range(1, len(values))
        ]
    return [0.0, *map(float, z_scores)]


def score_without_outliers(data_dir: str) -> Iterator[tuple]:
    for key, rows in load_series(data_dir, usable):
        history = []
        for row in rows:
            value = row["reading_value"] - rows[0]["reading_value"]
            score = None
            if len(history) >= 10 and len(set(history)) > 1:
                score = float(abs(value - np.mean(history)) / np.std(history))
            is_outlier = score is not None and score >= 4
            yield row["arrival_no"], *key, len(history), score, is_outlier
            if not is_outlier:
                history.append(value)


def clipped_baselines(data_dir: str) -> Iterator[tuple]:
    for key, rows in load_series(data_dir, usable):
        values = values_of(rows)
        for iteration in itertools.count():
            mean, stddev = statistics.mean(values), statistics.pstdev(values)
            inliers = [
                value
                for value in values
                if not stddev or round(abs(value - mean) / stddev, 9) < 4
            ]
            if inliers == values:
                yield *key, len(inliers), len(rows) - len(
                    inliers
                ), iteration, mean, stddev
                break
            values = inliers


def level_shift_segments(data_dir: str) -> Iterator[tuple]:
    def split_segments(rows: list[dict]) -> list[list[dict]]:
        values = [Fraction(value) for value in values_of(rows)]
        n = len(rows)
        prefix_sums = [0, *itertools.accumulate(values)]
        prefix_squares = [0, *itertools.accumulate(value * value for value in values)]

        def cost(start: int, stop: int) -> Fraction:
            return (
                prefix_squares[stop]
                - prefix_squares[start]
                - (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)
            )

        split_cost, split_index = min(
            ((cost(0, k) + cost(k, n), k) for k in range(12, n - 11)), default=(0, None)
        )
        if (
            split_index is None
            or cost(0, n) == 0
            or split_cost > cost(0, n) * Fraction(3, 4)
        ):
            return [rows]
        return split_segments(rows[:split_index]) + split_segments(rows[split_index:])

    for key, rows in load_series(data_dir, timed, "measured_at"):
        for segment_no, segment in enumerate(split_segments(rows), 1):
            time_range = segment[0]["measured_at"], segment[-1]["measured_at"]
            yield *key, segment_no, *time_range, len(segment), statistics.mean(
                values_of(segment)
            )


def fit_device_gains(data_dir: str) -> Iterator[tuple]:
    rows = [
        row
        for row in table(data_dir, "sensor_readings")
        if timed(row) and row["channel"] == "use"
    ]
    hourly = [row | {"hour": row["measured_at"].timestamp() // 3600} for row in rows]
    by_device = defaultdict(dict)
    by_hour = defaultdict(dict)
    for (device, hour), group in group_rows(hourly, "producer_id", "hour").items():
        by_device[device][hour] = by_hour[hour][device] = statistics.median(
            values_of(group)
        )

    def fit_least_squares(medians: dict, factors: dict) -> float:
        denominator = sum(factors[key] ** 2 for key in medians)
        return (
            sum(median * factors[key] for key, median in medians.items()) / denominator
            if denominator
            else 0.0
        )

    gains = dict.fromkeys(by_device, 1.0)
    for _ in range(10):
        signals = {
            hour: fit_least_squares(medians, gains) for hour, medians in by_hour.items()
        }
        gains = {
            device: fit_least_squares(medians, signals)
            for device, medians in by_device.items()
        }
    for device, gain in gains.items():
        yield device, len(by_device[device]), gain


def stream_fading_scores(data_dir: str) -> Iterator[tuple]:
    for key, rows in load_series(data_dir, usable):
        mean, variance = rows[0]["reading_value"], 0.0
        for n_prior, row in enumerate(rows):
            delta = row["reading_value"] - mean
            score = abs(delta) / math.sqrt(variance) if variance else None
            mean = mean + 0.05 * delta
            variance = 0.95 * (variance + 0.05 * delta * delta)
            yield row["arrival_no"], *key, mean, score, n_prior >= 10 and (
                score or 0
            ) >= 4


def stream_alert_cooldown(data_dir: str) -> Iterator[tuple]:
    limits = {
        row["channel"]: (row["low_limit"], row["high_limit"])
        for row in table(data_dir, "channel_limits")
    }
    for key, rows in load_series(data_dir, usable, "arrived_at"):
        (low, high), last_alert_at, n_suppressed = (
            limits.get(key[1], (None, None)),
            None,
            0,
        )
        for row in rows:
            value = row["reading_value"]
            arrived_at = row["arrived_at"]
            if not (
                low is not None and value < low or high is not None and value > high
            ):
                continue
            if (
                last_alert_at is None
                or arrived_at - last_alert_at >= datetime.timedelta(hours=1)
            ):
                yield row["arrival_no"], *key, arrived_at, value, n_suppressed
                last_alert_at, n_suppressed = arrived_at, 0
            else:
                n_suppressed += 1


def linked_groups(outlier_minutes: dict[str, set]) -> Iterator[tuple]:
    components = {device: {device} for device in outlier_minutes}
    for left, right in itertools.combinations(outlier_minutes, 2):
        n_shared = len(outlier_minutes[left] & outlier_minutes[right])
        if n_shared >= 2 and 5 * n_shared >= max(
            len(outlier_minutes[left]), len(outlier_minutes[right])
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    for device, component in components.items():
        yield device, len(outlier_minutes[device]), min(component), len(component)


def co_outlier_groups(data_dir: str) -> Iterator[tuple]:
    outlier_minutes = defaultdict(set)
    for (device, _), rows in load_series(
        data_dir, lambda row: row["producer_id"] is not None
    ):
        for row, score in zip(rows, detector_scores(values_of(rows)), strict=True):
            if 4 <= score < math.inf:
                outlier_minutes[device].add(row["arrived_at"].timestamp() // 60)
    return linked_groups(outlier_minutes)


def parse_finite_cell(text: str | None) -> float | None:
    """Parse a cell as a finite decimal number, returning None if it is invalid."""
    text = (text or "").strip()
    digits = text[:-1] if text[-1:] in tuple("fFdD") else text
    try:
        return float(digits) if set(digits) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def multichannel_scores(data_dir: str) -> Iterator[tuple]:
    channels = ("use_kw", "gen_kw", "fridge_kw", "heater_kw", "temp_c", "humidity_pct")
    meter_rows = table(data_dir, "meter_rows")
    vectors = {
        (row["row_id"], row["site_id"]): [
            parse_finite_cell(row[name]) for name in channels
        ]
        for row in meter_rows
    }
    vectors = {key: vector for key, vector in vectors.items() if None not in vector}
    centred = np.array(list(vectors.values())) - np.mean(list(vectors.values()), axis=0)
    inverse_covariance = np.linalg.inv(np.cov(centred.T, bias=True))
    for key, vector in zip(vectors, centred, strict=True):
        score = math.sqrt(vector @ inverse_covariance @ vector)
        yield *key, score, score >= 4


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)
