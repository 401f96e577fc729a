"""Bit-sliced Hamming distance search: each word operation compares a fingerprint against 64 others."""

from collections.abc import Iterator

import numpy as np

from gaugewatch.llm.arrays import group_indices, concat_ranges, slice_by_budget

LANES = 64
BLOCKS_PER_BATCH = 1 << 13
PLANES_PER_CHECK = 8
_ALL_ONES = ~np.uint64(0)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose 64-bit fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for span in slice_by_budget(n_blocks, BLOCKS_PER_BATCH):
        query = group_indices(n_blocks[span]) + span.start
        block = concat_ranges(starts[span] // LANES, n_blocks[span])
        lanes = _lane_mask_from(starts[query] - block * LANES) & ~_lane_mask_from(
            ends[query] - block * LANES
        )
        matched, lanes = _within_radius(
            planes, fingerprints[query], block, lanes, radius
        )
        hit, lane = np.nonzero(unpack_bits(lanes))
        yield query[matched][hit], block[matched][hit] * LANES + lane


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints so that ``planes[bit, block]`` holds that bit of each, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        _ALL_ONES << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (query, block) pairs with a match within ``radius``, and their matching lane masks.

    Each lane tracks its Hamming distance in a bit-sliced counter, stored as one word per counter bit. The counters are
    initialised to overflow exactly when the distance exceeds the radius.
    """

    def xor_plane(plane: int) -> np.ndarray:
        return planes[plane][blocks] ^ (-(queries >> plane & 1)).view(np.uint64)

    n_bits = max(radius.bit_length(), 1)
    initial_count = (1 << n_bits) - 1 - radius
    counter = [
        np.full(len(lanes), _ALL_ONES if initial_count >> bit & 1 else 0, np.uint64)
        for bit in range(n_bits)
    ]
    ids = np.arange(len(lanes))
    for first_plane in range(0, 64, PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            counter[0], carry = _carry_save_add(
                counter[0], xor_plane(plane), xor_plane(plane + 1)
            )
            for bit in range(1, n_bits):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        ids, queries, blocks, lanes, *counter = (
            column[active] for column in (ids, queries, blocks, lanes, *counter)
        )
    return ids, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
