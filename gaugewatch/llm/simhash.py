"""Near-duplicate detection with SimHash (Charikar, 2002) and a bit-sliced Hamming distance search.

Two fingerprints that differ in at most ``r`` bits match on at least ``m`` of any ``r + m`` bands, so each combination
of ``m`` bands is the bucket key of one hash table (Manku, Jain and Das Sarma, 2007). Fingerprints are deduplicated
before the search. Skewed buckets are split into bounded-size tiles, and each task emits a spanning forest instead of
every matching pair.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugewatch.llm.arrays import split_batches
from gaugewatch.llm.bit_slices import unpack_bits, find_close_pairs
from gaugewatch.llm.frames import broadcast_if_small, text_or_empty
from gaugewatch.operators.components import connected_components, union_sets
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import Folder, materialize_to_parquet

SEED = 42
SHINGLES_PER_BATCH = 65_535
TILES_PER_SHARD = 4
MAX_TASK_EDGES = 10_000


def find_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null texts and texts without
    words get fingerprint 0, which is matched like any other. All rows are returned, including duplicates.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    return link_fingerprints(
        materialize_to_parquet(compute_fingerprints(documents, shingle_size)),
        max_distance,
    )


def compute_fingerprints(documents: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in over half of the XXH64 hashes of a text's word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size`` words is
    treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                _compute_simhash(text, shingle_size)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 4096
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``tile_rows`` is a tuning parameter and does not affect the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    with Folder.for_block(fingerprints.sparkSession, "simhash") as temp_dir:
        distinct = materialize_to_parquet(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
            temp_dir,
        )
        edges = _find_spanning_edges(
            distinct.select("fingerprint"), max_distance, tile_rows, temp_dir
        )
        labels = connected_components(edges, MAX_TASK_EDGES).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = distinct.join(labels, "fingerprint", "left")
        labelled = materialize_to_parquet(
            labelled.withColumn("component", F.coalesce("component", "fingerprint")),
            temp_dir,
        )
        component_ids = materialize_to_parquet(
            labelled.groupBy("component").agg(F.min("least_id").alias("component_id")),
            temp_dir,
        )
        assignments = materialize_to_parquet(
            labelled.join(component_ids, "component").select(
                "fingerprint", "component_id"
            )
        )
    return fingerprints.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(itertools.islice(words, offset, None) for offset in range(width)),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _table_masks(n_fingerprints: int, max_distance: int, bucket_rows: int) -> list[int]:
    """Return each hash table's key bitmask, using the fewest bands that keep buckets small for random fingerprints."""
    key_bits = math.log2(max(n_fingerprints / bucket_rows, 1))
    n_key_bands = next(
        count
        for count in itertools.count(1)
        if 64 * count / (max_distance + count) >= key_bits
    )
    n_bands = max_distance + n_key_bands
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(key_bands) for key_bands in itertools.combinations(bands, n_key_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int, temp_dir: Folder
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints that yield the same components as all matching pairs."""
    n_fingerprints = fingerprints.count()
    masks = _table_masks(n_fingerprints, max_distance, tile_rows // 4)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.withColumn("bucket", F.explode(F.array(*bucket_keys)))

    # Hash-partition each skewed bucket into half-tile chunks; every pair of chunks forms one tile.
    skewed_buckets = (
        bucketed.groupBy("bucket").count().where(F.col("count") > tile_rows)
    )
    skewed_buckets = materialize_to_parquet(
        skewed_buckets.withColumn("n_chunks", F.ceil(2 * F.col("count") / tile_rows)),
        temp_dir,
    )
    n_extra_rows = (
        skewed_buckets.agg(F.sum(F.col("count") * (F.col("n_chunks") - 2))).first()[0]
        or 0
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), "n_chunks")
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("n_chunks") - 1), chunk),
        lambda other_chunk: F.xxhash64(
            "bucket", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
        ),
    )
    tiled = bucketed.join(broadcast_if_small(skewed_buckets, 24), "bucket", "left")
    tiled = tiled.select(
        "fingerprint", F.explode(F.coalesce(tiles, F.array("bucket"))).alias("tile")
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("tile")
        values = shard["fingerprint"].to_numpy()
        tile_ids = shard["tile"].to_numpy()
        roots = np.arange(len(values))
        for pairs in find_close_pairs(
            values, np.searchsorted(tile_ids, tile_ids, "right"), max_distance
        ):
            roots = union_sets(roots, np.stack(pairs))
        endpoints = np.sort(
            np.stack([values, values[roots]])[:, values != values[roots]], axis=0
        )
        return pa.table({"a": endpoints[0], "b": endpoints[1]})

    n_shards = (n_fingerprints * len(masks) + n_extra_rows) // (
        tile_rows * TILES_PER_SHARD
    ) + 1
    shards = tiled.withColumn("shard", F.pmod("tile", F.lit(n_shards)))
    shards = shards.repartition(
        shuffle_tasks(fingerprints.sparkSession), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(find_shard_edges, "a long, b long").distinct()
