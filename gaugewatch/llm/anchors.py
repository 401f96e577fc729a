"""Content-defined keys for grouping identical substrings (minimizers; Roberts et al., 2004).

A window is the ``length`` bytes starting at a position. Its anchor is the minimum hash of its ``width``-byte
substrings. Identical windows share an anchor. So do most adjacent windows, which can then be shuffled as a single run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gaugewatch.llm.arrays import sliding_uint64, mix_bits

# Number of windows hashed at once. Keeps the arrays in the CPU cache and bounds the size of a run.
CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of adjacent windows that share an anchor. Only a ``periodic`` run can contain duplicate windows."""

    start: np.ndarray
    n_bytes: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions in concatenated texts whose window fits within a single text."""
    sizes = np.diff(offsets)
    n_valid = np.maximum(sizes - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_valid, sizes - n_valid]).ravel(),
    )


def find_anchor_runs(
    data: np.ndarray, mask: np.ndarray, length: int, width: int
) -> AnchorRuns:
    """Group the windows selected by ``mask`` into runs. The mask must select at least one window."""
    chunks = [
        _find_runs_in_chunk(
            data[pos : pos + CHUNK_SIZE + length - 1],
            mask[pos : pos + CHUNK_SIZE],
            pos,
            length,
            width,
        )
        for pos in range(0, len(data), CHUNK_SIZE)
        if mask[pos : pos + CHUNK_SIZE].any()
    ]
    return AnchorRuns(*map(np.concatenate, zip(*chunks, strict=True)))


def _find_runs_in_chunk(
    data: np.ndarray, mask: np.ndarray, offset: int, length: int, width: int
) -> AnchorRuns:
    hashes, covered = (
        (sliding_uint64(data)[:-7].copy(), 8)
        if width >= 8
        else (data.astype(np.uint64), 1)
    )
    for step in _doubling_steps(covered, width):
        hashes = mix_bits(mix_bits(hashes[:-step]) + hashes[step:])
    anchors = hashes = hashes.view(np.int64)
    for step in _doubling_steps(1, length - width + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    mask = mask[: len(anchors)]
    run_continues = np.append(
        (anchors[1:] == anchors[:-1]) & (mask[1:] == mask[:-1]), False
    )
    ends = np.flatnonzero(~run_continues) + 1
    starts = np.concatenate([[0], ends[:-1]])
    # If a run continues after its anchor slides out of the window, the anchor occurs in it more than once.
    periodic = np.logical_or.reduceat(
        run_continues & (hashes[: len(anchors)] == anchors), starts
    )
    columns = (starts + offset, ends - starts + length - 1, anchors[starts], periodic)
    return AnchorRuns(*(column[mask[starts]] for column in columns))


def _doubling_steps(covered: int, target: int) -> Iterator[int]:
    while covered < target:
        step = min(covered, target - covered)
        yield step
        covered += step
