"""Exact deduplication of incoming batches against immutable snapshots of previously kept documents.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. A snapshot is
bucketed by SHA-256 digest, with a binary fuse filter per bucket. Duplicates within a batch are first grouped by digest.
The filters then rule out nearly all new digests, so only the remaining candidates are joined with the buckets and
compared byte for byte.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.llm.frames import broadcast_if_small, text_or_empty
from gaugewatch.llm.fuse_filter import FuseFilter
from gaugewatch.operators.joins import lookup_join
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import Folder, materialize_to_parquet, write_and_reload

ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 100_000
# In Java regular expressions, this matches ASCII whitespace only.
_WHITESPACE_PATTERN = r"\s+"
_FILTER_SCHEMA = (
    "bucket int, n_buckets int, seed long, segment_length long, cells binary"
)


class Snapshot:
    """An immutable folder of deduplicated texts."""

    def __init__(self, spark: SparkSession, path: str):
        self.filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        self.n_buckets = (self.filters.select("n_buckets").first() or [1])[0]
        self.texts = _read_bucketed_texts(spark, f"{path}/texts", self.n_buckets)

    @classmethod
    def write(cls, batch: DataFrame, decisions: DataFrame, path: str) -> "Snapshot":
        """Write a batch's kept rows to a new folder. ``decisions`` is the materialised result of ``deduplicate``."""
        spark = batch.sparkSession
        kept_df = decisions.where("kept")
        if Folder(spark, path).has("texts"):
            raise FileExistsError(f"{path} already holds a snapshot")
        n_buckets = min(
            max(kept_df.count() // ROWS_PER_BUCKET, shuffle_tasks(spark)), MAX_BUCKETS
        )
        with _temporary_table_name(spark) as table_name:
            writer = (
                _look_up_texts(kept_df, batch)
                .repartition(n_buckets, "digest")
                .write.bucketBy(n_buckets, "digest")
            )
            writer.saveAsTable(
                table_name, format="parquet", path=f"{path}/texts", compression="zstd"
            )
            digests = _with_filter_keys(
                spark.table(table_name).select("digest"), n_buckets
            )

        def build_filter(bucket: pa.Table) -> pa.Table:
            bucket_cols = {
                "bucket": bucket["bucket"][:1],
                "n_buckets": pa.array([n_buckets], pa.int32()),
            }
            fuse_filter = FuseFilter.of(bucket["key"].to_numpy())
            return pa.table(
                bucket_cols
                | {field: [value] for field, value in fuse_filter._asdict().items()}
            )

        write_and_reload(
            digests.drop("digest")
            .groupBy("bucket")
            .applyInArrow(build_filter, _FILTER_SCHEMA),
            f"{path}/filters",
        )
        return cls(spark, path)

    def screen(self, df: DataFrame) -> DataFrame:
        """Return the ``row_hash`` of rows whose ``digest`` the filters cannot rule out. Digests must be distinct."""

        def probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
            row_hashes = incoming.select(["row_hash"])
            if not incoming.num_rows or not filters.num_rows:
                return row_hashes[:0]
            fuse_filter = FuseFilter(
                **filters.select(FuseFilter._fields).to_pylist()[0]
            )
            return row_hashes.filter(fuse_filter.may_hold(incoming["key"].to_numpy()))

        incoming = (
            _with_filter_keys(df.select("row_hash", "digest"), self.n_buckets)
            .drop("digest")
            .groupBy("bucket")
        )
        return incoming.cogroup(self.filters.groupBy("bucket")).applyInArrow(
            probe_filter, "row_hash long"
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Join candidates to the snapshot on ``digest``, setting ``stored_id`` only if the texts are byte-identical."""
        stored = self.texts.select(
            "digest", F.struct("doc_id").alias("id"), F.col("text").alias("stored_text")
        )
        matched_id = F.when(F.col("text") == F.col("stored_text"), F.col("id"))
        return candidates.join(stored, "digest").select(
            "digest", matched_id.alias("stored_id")
        )


def deduplicate(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``kept`` and the ``digest`` of the normalised text for each row of a batch.

    ``row_hash`` is included so that ``Snapshot.write`` can look up the original row.

    If a text is already in a snapshot, the stored row is kept. Otherwise the row with the lowest id is kept, with nulls
    sorted last; among identical rows, exactly one is kept. A null text is treated as empty. Other columns are ignored,
    and empty input gives empty output.
    """
    hashed = materialize_to_parquet(
        _normalise_and_digest(_with_row_hash(batch))
        .drop("text")
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_no", "row_hash")
    ).alias("first")
    with Folder.for_block(batch.sparkSession, "dedup") as scratch:
        groups = materialize_to_parquet(
            hashed.groupBy("digest").agg(first_row).select("digest", "first.*"), scratch
        )
        matches = [
            snapshot.confirm(
                _look_up_texts(
                    materialize_to_parquet(snapshot.screen(groups), scratch), batch
                )
            )
            for snapshot in snapshots
        ]
        empty_df = batch.sparkSession.createDataFrame(
            [], "digest binary, stored_id struct<doc_id: long>"
        ).limit(0)
        stored = (
            reduce(DataFrame.union, matches, empty_df)
            .groupBy("digest")
            .agg(F.min("stored_id").alias("stored_id"))
        )
        is_new = F.isnull("stored_id")
        canonical_ids = groups.join(stored, "digest", "left").select(
            "digest",
            F.when(is_new, F.col("doc_id"))
            .otherwise(F.col("stored_id.doc_id"))
            .alias("keep_id"),
            F.when(is_new, F.col("row_no")).alias("kept_row_no"),
        )
        decisions = hashed.join(materialize_to_parquet(canonical_ids), "digest")
    is_kept = F.equal_null("row_no", "kept_row_no").alias("kept")
    return decisions.select("doc_id", "keep_id", is_kept, "digest", "row_hash")


def deduplicate_corpus(documents: DataFrame, n_batches: int = 2) -> DataFrame:
    """Run ``deduplicate`` on a whole table in batches of ascending ids, and add each row's ``group_size``.

    Each batch is deduplicated against snapshots of the earlier ones, so the duplicate with the lowest id is kept
    regardless of the number of batches. Edge cases are handled as in ``deduplicate``.
    """
    spark = documents.sparkSession
    upper_bounds = documents.approxQuantile(
        "doc_id", [i / n_batches for i in range(n_batches)], 0.01
    )[1:]
    remaining = documents
    snapshots = []
    decisions = []
    with Folder.for_block(spark, "snapshots") as folder:
        for batch_no, upper_bound in enumerate(map(int, upper_bounds)):
            batch = remaining.where(F.col("doc_id") <= upper_bound)
            remaining = remaining.where(
                (F.col("doc_id") > upper_bound) | F.isnull("doc_id")
            )
            decisions.append(materialize_to_parquet(deduplicate(batch, snapshots)))
            snapshots.append(
                Snapshot.write(batch, decisions[-1], folder / str(batch_no))
            )
        decisions.append(materialize_to_parquet(deduplicate(remaining, snapshots)))
    all_decisions = reduce(DataFrame.union, decisions).drop("row_hash")
    group_sizes = all_decisions.groupBy("digest", "keep_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(all_decisions, group_sizes, ["digest", "keep_id"])


def _with_row_hash(documents: DataFrame) -> DataFrame:
    df = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return df.withColumn("row_hash", F.xxhash64("doc_id", "text"))


def _normalise_and_digest(df: DataFrame) -> DataFrame:
    normalised = df.withColumn(
        "text", F.regexp_replace("text", _WHITESPACE_PATTERN, " ")
    )
    return normalised.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _look_up_texts(keys_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Look up normalised texts for a materialised set of ``row_hash`` keys. A collision only adds an extra text."""
    matched = _with_row_hash(batch).join(
        broadcast_if_small(keys_df.select("row_hash"), 8), "row_hash", "left_semi"
    )
    return _normalise_and_digest(matched).select("digest", "doc_id", "text")


def _with_filter_keys(df: DataFrame, n_buckets: int) -> DataFrame:
    return df.withColumns(
        {
            "bucket": F.pmod(F.hash("digest"), F.lit(n_buckets)),
            "key": F.xxhash64("digest"),
        }
    )


def _read_bucketed_texts(spark: SparkSession, path: str, n_buckets: int) -> DataFrame:
    """Read a snapshot's texts as a bucketed table, so that joins on ``digest`` do not shuffle them."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} (digest binary, doc_id long, text string) USING parquet "
            f"CLUSTERED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table leaves its files in place.
    """
    table_name = f"gaugewatch_snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
