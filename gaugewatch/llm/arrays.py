"""Array helpers for the work that tasks do on Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: the usual odd multiplier for scattering bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings without nulls, end to end, and the offsets that bound each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut an array into consecutive byte strings of the given numbers of elements."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes that start there as a little-endian number, padded with zeros."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of the bits of unsigned 64-bit numbers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, then the running total of the lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    edges = lengths_to_offsets(lengths)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive groups of the given lengths, the group of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each maximal run of true values starts, and where it has ended."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most the budget plus the cost of their last element."""
    changes = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*changes.tolist(), len(costs)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about so many bytes in its column ``text``."""
    for batch in batches:
        for rows in slice_by_budget(
            np.diff(flatten_strings(batch["text"])[1]) + 1, text_bytes
        ):
            yield batch[rows]
