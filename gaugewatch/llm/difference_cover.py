"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from gaugewatch.llm.arrays import sliding_uint64


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    sample = _sort_sample_suffixes(text, size)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    return _merge_suffixes(text, rank, sample, size)


def find_adjacent_prefix_matches(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices ``i`` where ``suffixes[i]`` and ``suffixes[i + 1]`` share a prefix of ``length`` bytes."""
    words, width = (sliding_uint64(data).copy(), 8) if length >= 8 else (data, 1)
    indices = np.arange(len(suffixes) - 1)
    for shift in (length - width, *range(0, length - width, width)):
        indices = indices[
            words[shift:][suffixes[indices]] == words[shift:][suffixes[1:][indices]]
        ]
    return indices


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples, recursing on ties.

    The first half ends in a padded triple, so comparisons in the reduced string never cross into the second half.
    """
    starts = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    base = int(text.max()) + 1
    pairs = text[starts] * base + text[1:][starts]
    if base**3 >= 1 << 63:
        pairs = _rank_keys(pairs)[1]
    order, ranks = _rank_keys(pairs * base + text[2:][starts])
    if ranks[order[-1]] < len(ranks):
        order = build_suffix_array(ranks)
    starts = starts[order]
    return starts[1:] if starts[0] == size else starts


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's one-based dense rank."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return order, ranks


def _merge_suffixes(
    text: np.ndarray, rank: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at positions 0 modulo 3 and merge them into the sorted sample.

    A mod-0 and a mod-1 suffix are both in the sample after skipping one symbol; a mod-0 and a mod-2 suffix after two.
    """

    def sort_keys(starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return text[starts] * (size + 1) + ranks[1:][starts]

    is_mod1 = sample % 3 == 1
    mod1 = sample[np.flatnonzero(is_mod1)]
    mod2 = sample[np.flatnonzero(~is_mod1)]
    keys = sort_keys(np.arange(0, size, 3), rank)
    order = np.argsort(keys)
    mod0 = order * 3
    n_mod1_before = np.searchsorted(sort_keys(mod1, rank), keys[order])

    # The joint rank of the mod-0 and mod-1 suffixes encodes the second symbol and the sample suffix that follows it.
    joint_rank = np.zeros(size + 3, np.int64)
    joint_rank[_insert_sorted(mod1, n_mod1_before, mod0)] = np.arange(
        1, len(mod1) + len(mod0) + 1
    )
    n_mod2_before = np.searchsorted(
        sort_keys(mod2, joint_rank), sort_keys(mod0, joint_rank)
    )
    return _insert_sorted(sample, n_mod1_before + n_mod2_before, mod0)


def _insert_sorted(
    existing: np.ndarray, insertion_points: np.ndarray, new: np.ndarray
) -> np.ndarray:
    positions = insertion_points + np.arange(len(new))
    is_existing = np.ones(len(existing) + len(new), bool)
    is_existing[positions] = False
    merged = np.empty(len(is_existing), np.int64)
    merged[positions], merged[np.flatnonzero(is_existing)] = new, existing
    return merged
