"""Pack document pieces into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001)."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.sources.folders import materialize_to_parquet

_ROW_NO = "_packed_row_no"


class OpenBins:
    """Tracks at most ``max_open`` open bins, using a bitset where bit ``f`` is set if a bin has free space ``f``."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest open bin that fits it, or in a new bin. Return the bin id and item offset."""
        if candidate_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            if self._n_open == self._max_open and length < self._capacity:
                self._take(_lowest_bit(self._free_spaces))
            free_space, bin_id = self._capacity, self._n_made
            self._n_made += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    open_bins: int = 512,
    lane_sequences: int = 2048,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Pieces are hash-partitioned into lanes of about ``lane_sequences`` sequences each. Each lane is packed
    independently in hash order, so the result is deterministic across clusters and retries. Duplicate pieces are
    packed after all first occurrences, so copies of a piece share a sequence only by chance.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows and
    null ids are packed normally, and a null length is treated as 0. Empty input yields empty output. Raises
    ``ValueError`` if a length is negative or exceeds ``capacity``.
    """
    pieces = materialize_to_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            _ROW_NO, F.monotonically_increasing_id()
        )
    )
    total_length, min_length, max_length = (
        value or 0
        for value in pieces.agg(
            F.sum("length"), F.min("length"), F.max("length")
        ).first()
    )
    if min_length < 0 or max_length > capacity:
        raise ValueError(
            f"lengths must lie between 0 and {capacity}; found {min_length} to {max_length}"
        )
    n_lanes = total_length // (capacity * lane_sequences) + 1

    def pack_lane(lane: pa.Table) -> pa.Table:
        lengths = lane["length"].to_numpy()
        bins = OpenBins(capacity, open_bins)
        order = _arrival_order(lane["draw"].to_numpy(), lengths)
        placements = np.array(
            [bins.place(length) for length in lengths[order].tolist()], np.int64
        )
        bin_ids, offsets = placements[np.argsort(order)].T
        sequence_ids = bin_ids * n_lanes + lane["lane"].to_numpy()
        return pa.table(
            {_ROW_NO: lane[_ROW_NO], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Send only lengths and keys to Python workers. Other columns, such as token ids, can be thousands of times larger.
    piece_hash = F.xxhash64("doc_id", "piece")
    length = F.coalesce("length", F.lit(0))
    lanes = pieces.select(_ROW_NO, piece_hash.alias("draw"), length.alias("length"))
    lanes = lanes.withColumn("lane", F.pmod("draw", F.lit(n_lanes)))
    placements = materialize_to_parquet(
        lanes.groupBy("lane").applyInArrow(
            pack_lane, f"{_ROW_NO} long, sequence_id long, offset long"
        )
    )
    return pieces.join(placements.hint("shuffle_hash"), _ROW_NO).drop(_ROW_NO)


def _arrival_order(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.lexsort([lengths, hashes])
    duplicate_rank = np.arange(len(order)) - np.searchsorted(
        hashes[order], hashes[order]
    )
    return order[np.argsort(duplicate_rank, kind="stable")]


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("parts.doc_id"),
        "offsets": F.col("parts.offset"),
    }
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(columns)
        .drop("parts")
    )
