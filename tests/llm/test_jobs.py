"""Test the built-in jobs on realistic tables against SQL, brute-force references or held-out labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugewatch.llm import jobs
from gaugewatch.sources.catalog import load
from tests.llm.test_packing import assert_no_gaps, get_tokenizer_path
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_near_dedup, reference_simhash
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return [
        tuple(row)
        for row in load(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]


def test_suffix_array_dedup(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(rows, 200)
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, sample_dir), expected)


def test_best_fit_packing(spark, sample_dir, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(4096, len(token_ids), 4096)))
        expected += [
            (doc_id, index, index * 4096, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    packed = jobs.best_fit_packing(spark, sample_dir).collect()
    assert Counter(row[:5] for row in packed) == Counter(expected)
    assert (
        assert_no_gaps(packed, 4096) <= 1.02 * sum(row.length for row in packed) / 4096
    )


def test_simhash_dedup(spark, sample_dir, rows):
    groups = reference_near_dedup(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_id)
        for doc_id, fingerprint, min_id in groups
    ]
    assert_same_rows(jobs.simhash_dedup(spark, sample_dir), expected)


def test_source_mixing(spark, sample_dir, rows):
    mixed_pdf = jobs.source_mixing(spark, sample_dir).toPandas().set_index("doc_id")
    assert mixed_pdf["size"].to_dict() == {
        doc_id: len(text.encode().split()) for doc_id, text in rows
    }
    source_stats = mixed_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()


def test_exact_dedup(spark, sample_dir):
    assert_same_rows(
        jobs.exact_dedup(spark, sample_dir), run_sql(jobs.EXACT_DEDUP_SQL, sample_dir)
    )


def test_toxicity_scores(spark, large_sample_dir):
    scored_df = jobs.toxicity_scores(spark, large_sample_dir).join(
        load(spark, large_sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.where("held_out").select("toxic", "predicted").collect())
    )
    # Allow for label noise: 5% of the texts labelled toxic in these tables contain no insult.
    assert confusion_matrix[1, 0] <= 0.07 * (
        confusion_matrix[1, 0] + confusion_matrix[1, 1]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_quality_scores(spark, large_sample_dir):
    scored_df = jobs.quality_scores(spark, large_sample_dir).join(
        load(spark, large_sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.select("quality", "keep").collect())
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
