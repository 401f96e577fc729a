"""Three-wise binary fuse filter (Graf and Lemire, 2022): a static membership filter using about nine bits per key."""

import itertools
import math
from typing import NamedTuple

import numpy as np

from gaugewatch.llm.arrays import mix_bits


class FuseFilter(NamedTuple):
    """Approximate membership filter that maps each key to one cell in each of three consecutive segments.

    For every key in the set, those cells XOR to the key's 8-bit fingerprint. The false positive rate is 1 in 256.
    """

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys."""
        keys = np.unique(keys)
        segment_length, n_cells = _compute_dimensions(max(len(keys), 2))
        for seed in itertools.count():
            cell_indices, fingerprints = _hash_keys(keys, seed, segment_length, n_cells)
            layers = _peel(cell_indices, n_cells)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        cells = np.zeros(n_cells, np.uint8)
        for peeled, singleton_cells in reversed(layers):
            cells[singleton_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[cell_indices[:, peeled]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each 64-bit key for membership. False positives are possible, but false negatives are not."""
        cell_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.cells)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[cell_indices])
            == fingerprints
        )


def _compute_dimensions(n_keys: int) -> tuple[int, int]:
    """Return the segment length and number of cells, using the formulas from the paper."""
    segment_length = 1 << min(int(math.log(n_keys, 3.33) + 2.25), 18)
    cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
    return (
        segment_length,
        max(math.ceil(n_keys * cells_per_key / segment_length), 3) * segment_length,
    )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' cell indices, with shape ``(3, len(keys))``, and their 8-bit fingerprints."""
    first_hash = mix_bits(mix_bits(mix_bits(keys.view(np.uint64)) + np.uint64(seed)))
    second_hash = mix_bits(first_hash).view(np.int64)
    segment = (
        (first_hash >> np.uint64(8)) % np.uint64(n_cells // segment_length - 2)
    ).astype(np.int64)
    cell_indices = [
        (segment + i) * segment_length + (second_hash >> 21 * i) % segment_length
        for i in range(3)
    ]
    return np.stack(cell_indices), first_hash.astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that map to a singleton cell. Return each layer's key indices and singleton cells."""
    key_counts = np.bincount(cell_indices.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(
        key_index_sums,
        cell_indices.ravel(),
        np.tile(np.arange(cell_indices.shape[1]), 3),
    )
    layers = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return layers
