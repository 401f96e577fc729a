"""Per-key streaming state fields and their incremental update rules; see ``with_keyed_state``."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

StateFields = dict[str, int | float]

# Sentinel for "no timestamp yet": far in the past, but not so far that subtracting it overflows.
NEVER = -(2**62)


class Recurrence(ABC):
    """Numeric state for one key. In rows, timestamps are epoch microseconds, and NaN and infinities are strings."""

    @abstractmethod
    def blank(self) -> StateFields:
        """Return the state before a key's first row. Ints map to ``bigint`` fields and floats to ``double``."""

    @abstractmethod
    def advance(self, state: StateFields, row: dict) -> StateFields:
        """Return this recurrence's updated state fields after applying a row."""


@dataclass(frozen=True)
class RunningMoments(Recurrence):
    """Count, mean and sum of squared deviations of a column (Welford, 1962).

    With ``zero_start``, the first value is treated as 0.
    """

    value: str
    zero_start: bool

    def blank(self) -> StateFields:
        return {"n": 0, "mean": 0.0, "m2": 0.0}

    def advance(self, state: StateFields, row: dict) -> StateFields:
        n = state["n"] + 1
        delta = (0.0 if n == 1 and self.zero_start else float(row[self.value])) - state[
            "mean"
        ]
        mean_increment = delta / n
        return {
            "n": n,
            "mean": state["mean"] + mean_increment,
            "m2": state["m2"] + (n - 1) * mean_increment * delta,
        }


@dataclass(frozen=True)
class LastTimestamp(Recurrence):
    """Tracks the timestamp of the key's most recently processed row."""

    time: str
    name: str

    def blank(self) -> StateFields:
        return {self.name: NEVER}

    def advance(self, state: StateFields, row: dict) -> StateFields:
        return {self.name: row[self.time]}


@dataclass(frozen=True)
class RecentValues(Recurrence):
    """Tracks a column's last ``count`` values as ``recent_1`` (newest), ``recent_2`` and so on, padded with NaN."""

    value: str
    count: int

    @cached_property
    def _names(self) -> list[str]:
        return [f"recent_{lag}" for lag in range(1, self.count + 1)]

    def blank(self) -> StateFields:
        return dict.fromkeys(self._names, math.nan)

    def advance(self, state: StateFields, row: dict) -> StateFields:
        return dict(
            zip(
                self._names,
                [float(row[self.value]), *map(state.get, self._names)],
                strict=False,
            )
        )


@dataclass(frozen=True)
class FadingMoments(Recurrence):
    """Exponentially weighted mean and variance of a column, with smoothing factor ``weight``."""

    value: str
    weight: float

    def blank(self) -> StateFields:
        return {"n": 0, "mean": 0.0, "variance": 0.0}

    def advance(self, state: StateFields, row: dict) -> StateFields:
        value = float(row[self.value])
        mean = state["mean"] if state["n"] else value
        delta = value - mean
        variance = (1 - self.weight) * (state["variance"] + self.weight * delta * delta)
        return {
            "n": state["n"] + 1,
            "mean": mean + self.weight * delta,
            "variance": variance,
        }


@dataclass(frozen=True)
class Cooldown(Recurrence):
    """Throttles a key to one row per ``wait``, tracking the last send time and the number of rows suppressed since."""

    time: str
    wait: int

    def blank(self) -> StateFields:
        return {"sent_at": NEVER, "held": 0}

    def advance(self, state: StateFields, row: dict) -> StateFields:
        if row[self.time] - state["sent_at"] >= self.wait:
            return {"sent_at": row[self.time], "held": 0}
        return {"held": state["held"] + 1}
