"""Vectorized word splitting and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    flatten_strings,
    group_indices,
    concat_ranges,
    find_true_runs,
    mix_bits,
)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


class Words:
    """The words (maximal runs of word bytes) in a batch of non-null texts. A newline is appended to each text."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray):
        self.n_texts = len(texts)
        self.data, self.offsets = flatten_strings(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        self.starts, self.ends = find_true_runs(is_word_byte.take(self.data))
        self.lengths = self.ends - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.text_no = group_indices(self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_windows = sliding_uint64(self.data)
        hashes = _hash_chunks(uint64_windows, self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = (
            _hash_chunks(
                uint64_windows,
                self.starts[word_idx] + offsets,
                lengths[word_idx] - offsets,
            )
            + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix_bits(chunk_hashes), lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return mix_bits(hashes)

    def share(self, word_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``word_values`` for each text, or 0 for a text without words."""
        return np.bincount(self.text_no, word_values, self.n_texts) / np.maximum(
            self.counts, 1
        )


def _hash_chunks(
    uint64_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    return mix_bits(uint64_windows[starts] << unused_bits >> unused_bits)
