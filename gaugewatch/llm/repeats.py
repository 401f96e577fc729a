"""Suffix-array deduplication: remove every long byte string that occurs more than once in a corpus.

Only the first ``min_bytes`` bytes of a suffix (its window) determine whether it is a duplicate. The suffix array is
therefore sharded by a key derived from the window (its anchor), so equal windows are routed to the same shard:

1. Texts are split into pieces, one per run of windows with the same anchor. An anchor that occurs once in the corpus
   cannot have a match, so only its position is shuffled, never its text.
2. Each shard sorts its suffixes with the difference-cover algorithm and compares adjacent suffixes byte by byte.
3. A skewed anchor with too much text for one shard is salted across several. Each of those shards forwards its
   distinct windows to another pass with wider anchors, which finds the duplicates across shards.

Hashes are used only for partitioning, never to test windows for equality.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm import anchors
from gaugewatch.llm.arrays import (
    to_binary_array,
    flatten_strings,
    concat_ranges,
    find_true_runs,
    split_batches,
)
from gaugewatch.llm.difference_cover import (
    find_adjacent_prefix_matches,
    build_suffix_array,
)
from gaugewatch.llm.frames import text_or_empty
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import Folder, materialize_to_parquet

# Composite key that distinguishes rows even when ids are null or duplicated.
_ROW_KEYS = ["id", "text_hash"]
_ANCHOR_RUN_SCHEMA = (
    "id long, text_hash long, start long, n_bytes long, anchor long, periodic boolean"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (byte offsets, end-exclusive) and ``kept``
    bytes, which may begin or end mid-character. All occurrences are removed, including overlapping ones and those in
    the same text. Matches never cross document boundaries. ``shard_bytes`` limits how much data is sorted at once and
    does not affect the result.

    Null text is treated as empty. Null and duplicate ids are preserved, and duplicate rows match each other. Columns
    other than ``doc_id`` and ``text`` are ignored. Empty input yields empty output.
    """
    if min_bytes < 2 or shard_bytes < 4 * min_bytes:
        raise ValueError(
            "min_bytes must be at least 2, and shard_bytes at least four times as much"
        )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    with Folder.for_block(documents.sparkSession, "repeats") as scratch:
        repeated_spans = _find_repeated_spans(
            texts.drop("doc_id"), min_bytes, shard_bytes, scratch
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "n_bytes")))
        spans_by_row = materialize_to_parquet(
            repeated_spans.groupBy(_ROW_KEYS).agg(sorted_spans.alias("found"))
        )
    texts_with_spans = texts.join(
        spans_by_row.hint("shuffle_hash"), _ROW_KEYS, "left"
    ).select("doc_id", "text", "found")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, length: int, shard_bytes: int, scratch: Folder
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated windows."""
    runs = materialize_to_parquet(
        texts.mapInArrow(
            partial(_split_into_anchor_runs, length, math.ceil(length / 4)),
            _ANCHOR_RUN_SCHEMA,
        ),
        scratch,
    )
    assignments = F.collect_set(F.struct("start", "n_bytes", "shard", "salted")).alias(
        "places"
    )
    candidates = materialize_to_parquet(
        _assign_shards(runs, shard_bytes, scratch).groupBy(_ROW_KEYS).agg(assignments),
        scratch,
    )
    pieces = texts.join(candidates.hint("shuffle_hash"), _ROW_KEYS).select(
        *_ROW_KEYS, "text", F.inline("places")
    )
    pieces = pieces.withColumn(
        "text", F.col("text").substr(F.col("start") + 1, F.col("n_bytes"))
    )

    span_dfs = []
    for next_width in chain([length - length // 8], repeat(length)):
        results = materialize_to_parquet(
            _search_shards(pieces, length, next_width), scratch
        )
        span_dfs.append(
            results.where(F.isnull("anchor")).select(*_ROW_KEYS, "start", "n_bytes")
        )
        pending = results.where(F.isnotnull("anchor"))
        if pending.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        pieces = _assign_shards(pending, shard_bytes, scratch)


def _assign_shards(runs: DataFrame, shard_bytes: int, scratch: Folder) -> DataFrame:
    """Keep the runs whose anchor occurs more than once, and add their ``shard`` and a ``salted`` flag."""
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("uses"),
        F.sum("n_bytes").alias("anchor_bytes"),
    )
    repeated_anchors = materialize_to_parquet(
        anchor_stats.where(F.col("uses") > 1).drop("uses"), scratch
    )
    n_shards = (
        repeated_anchors.agg(F.sum("anchor_bytes")).first()[0] or 0
    ) // shard_bytes + 1
    n_salts = F.ceil(F.col("anchor_bytes") / shard_bytes)
    shard = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64(*_ROW_KEYS, "start"), n_salts)),
        F.lit(n_shards),
    )
    return runs.join(repeated_anchors, "anchor").withColumns(
        {"shard": shard, "salted": n_salts > 1}
    )


def _search_shards(pieces: DataFrame, length: int, next_width: int) -> DataFrame:
    """Search each shard, returning repeated spans (null anchor) and pieces for the next pass (non-null anchor)."""

    def search_shard(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks()
        data, offsets = flatten_strings(texts)
        is_repeated, is_canonical = _compare_suffixes(texts, length)
        starts, ends = find_true_runs(is_repeated)
        spans = anchors.AnchorRuns(
            starts,
            ends - starts + length - 1,
            *_null_arrays(len(starts), "int64", "bool"),
        )
        tables = [
            _to_document_offsets(shard, offsets, spans).append_column(
                "text", *_null_arrays(len(starts), "binary")
            )
        ]

        is_canonical &= np.repeat(shard["salted"].to_numpy(), np.diff(offsets))
        if is_canonical.any():
            runs = anchors.find_anchor_runs(data, is_canonical, length, next_width)
            text = to_binary_array(
                data[concat_ranges(runs.start, runs.n_bytes)], runs.n_bytes
            )
            tables.append(
                _to_document_offsets(shard, offsets, runs).append_column("text", text)
            )
        return pa.concat_tables(tables)

    pieces = pieces.select("shard", *_ROW_KEYS, "start", "salted", "text")
    shards = pieces.repartition(shuffle_tasks(pieces.sparkSession), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(search_shard, f"{_ANCHOR_RUN_SCHEMA}, text binary")


def _compare_suffixes(pieces: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over byte positions: windows repeated within ``pieces``, and each window's canonical occurrence.

    At most two copies of a piece are sorted. Further copies reuse the second copy's result.
    """
    representatives, selected = _select_first_two_copies(pieces)
    data, offsets = flatten_strings(pieces.take(selected))
    sizes = np.diff(offsets)[representatives]
    is_window = anchors.valid_window_mask(offsets, length)

    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_window[suffixes]]
    matches = find_adjacent_prefix_matches(data, suffixes, length)
    is_repeated = np.zeros_like(is_window)
    is_canonical = is_window.copy()
    is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
    is_canonical[suffixes[matches + 1]] = False

    source_idx = concat_ranges(offsets[representatives], sizes)
    is_selected = selected[representatives] == np.arange(len(pieces))
    return is_repeated[source_idx], is_canonical[source_idx] & np.repeat(
        is_selected, sizes
    )


def _select_first_two_copies(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Select the first two copies of each distinct piece.

    Returns the index of each piece's representative within the selection, and the indices of the selected pieces.
    """
    codes = pieces.dictionary_encode().indices.to_numpy()
    is_duplicate = np.unique(codes, return_index=True)[1][codes] < np.arange(len(codes))
    _, selected, representatives = np.unique(
        2 * codes + is_duplicate, return_index=True, return_inverse=True
    )
    return representatives, selected


def _split_into_anchor_runs(
    length: int, anchor_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flatten_strings(batch["text"])
        is_window = anchors.valid_window_mask(offsets, length)
        if is_window.any():
            yield from _to_document_offsets(
                batch,
                offsets,
                anchors.find_anchor_runs(data, is_window, length, anchor_width),
            ).to_batches()


def _to_document_offsets(
    rows: pa.Table | pa.RecordBatch, offsets: np.ndarray, runs: anchors.AnchorRuns
) -> pa.Table:
    """Convert offsets in the concatenated text buffer to offsets in the source documents."""
    row_idx = np.searchsorted(offsets, runs.start, "right") - 1
    base_offset = (
        rows["start"].to_numpy()[row_idx] if "start" in rows.column_names else 0
    )
    runs = runs._replace(start=runs.start - offsets[row_idx] + base_offset)
    return pa.table(
        {name: rows[name].take(row_idx) for name in _ROW_KEYS} | runs._asdict()
    )


def _null_arrays(count: int, *dtypes: str) -> list[pa.Array]:
    return [pa.nulls(count, dtype) for dtype in dtypes]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        spans = [
            _merge_spans(row_spans or []) for row_spans in batch["found"].to_pylist()
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(spans, _SPANS_TYPE),
            "kept": pa.array(map(_bytes_outside_spans, texts, spans), pa.binary()),
        }
        yield pa.record_batch(columns)


def _merge_spans(sorted_spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in sorted_spans:
        start = span["start"]
        end = span["start"] + span["n_bytes"]
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[0::2], boundaries[1::2], strict=True)
    )
