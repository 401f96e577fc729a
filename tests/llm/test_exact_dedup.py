import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugewatch.llm.exact_dedup import Snapshot, deduplicate, deduplicate_corpus
from gaugewatch.llm.fuse_filter import FuseFilter
from gaugewatch.session import temporary_settings
from tests.llm.corpora import create_documents_df, edge_case_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).digest()
        yield from (
            (doc_id, ids[0], rank == 0, digest, len(ids))
            for rank, doc_id in enumerate(ids)
        )


def write_snapshot(spark, rows, path, previous_snapshots=()):
    batch_df = create_documents_df(spark, rows)
    return Snapshot.write(
        batch_df, deduplicate(batch_df, previous_snapshots), str(path)
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 100, 5000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys)
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(np.arange(100_000)).mean() < 1 / 200
    assert n_keys < 300_000 or len(fuse_filter.cells) < 1.2 * n_keys


@pytest.mark.parametrize("n_batches", [1, 3])
def test_keeps_min_id_regardless_of_batch_count(spark, n_batches):
    rng = random.Random(10)
    variants = [
        "a b",
        "a  b",
        "a\t\r\nb",
        "a\x0bb",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "a\x1cb",
    ]
    texts = [
        rng.choice([*variants, f"text {rng.randrange(80)}"] + ["hot"] * 5)
        for _ in range(600)
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), 600), texts, strict=True),
        *edge_case_rows(),
    ]
    actual = deduplicate_corpus(create_documents_df(spark, rows), n_batches).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_exact_dedup(rows))


def test_deduplicates_batch_against_reloaded_snapshots(spark, tmp_path):
    first_snapshot = write_snapshot(
        spark,
        [(50, "old text"), (51, "old  text"), (None, "unnamed")],
        tmp_path / "it's first",
    )
    write_snapshot(
        spark, [(60, "old text"), (61, "newer")], tmp_path / "second", [first_snapshot]
    )
    snapshots = [
        Snapshot(spark.newSession(), str(tmp_path / name))
        for name in ("it's first", "second")
    ]
    assert [row.text for row in snapshots[1].texts.collect()] == ["newer"]

    batch_df = create_documents_df(
        spark, [(1, "old\ntext"), (2, "newer"), (3, "new"), (4, "new"), (5, "unnamed")]
    )
    actual = sorted(row[:3] for row in deduplicate(batch_df, snapshots).collect())
    assert actual == [
        (1, 50, False),
        (2, 61, False),
        (3, 3, True),
        (4, 3, False),
        (5, None, False),
    ]
    with pytest.raises(FileExistsError):
        Snapshot.write(
            batch_df, batch_df.withColumn("kept", F.lit(True)), str(tmp_path / "second")
        )


def test_match_requires_equal_bytes_and_bucketed_snapshot_is_not_shuffled(
    spark, tmp_path
):
    snapshot = write_snapshot(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)], tmp_path
    )
    unseen_df = spark.range(5000).selectExpr(
        "id AS row_hash", "binary(string(id)) AS digest"
    )
    assert snapshot.screen(unseen_df).count() < 50
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = (
            snapshot.confirm(unseen_df.withColumn("text", F.lit("")))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange") == 1

    # Simulate a hash collision by changing a stored text while keeping its digest.
    snapshot.texts = snapshot.texts.replace("text 7", "another text")
    result_df = deduplicate(
        create_documents_df(spark, [(907, "text 7"), (908, "text 8")]), [snapshot]
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (907, 907, True),
        (908, 8, False),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert deduplicate_corpus(create_documents_df(spark, [])).collect() == []
    assert (
        deduplicate(
            create_documents_df(spark, [(1, "a")]),
            [write_snapshot(spark, [], tmp_path)],
        )
        .first()
        .kept
    )
