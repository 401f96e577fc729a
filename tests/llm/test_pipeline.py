import random
from collections import Counter

import pytest

import corpus_pipeline
from gaugewatch.llm import jobs
from gaugewatch.sources.catalog import load
from tests.llm.corpora import create_documents_df, edge_case_rows, random_text
from tests.llm.test_packing import assert_no_gaps

SCHEMA = "doc_id long, text string, source string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def rows():
    """Return synthetic documents: an original, an exact duplicate, a near-duplicate, a toxic text and edge cases."""
    text = random_text(random.Random(14), 300)
    texts = [
        text,
        text.replace(" ", "\n"),
        text + " Coda.",
        "You worthless stupid idiot.",
    ]
    return [
        (doc_id, text, None if doc_id is None else "web")
        for doc_id, text in [*enumerate(texts), *edge_case_rows()]
    ]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", [3]),
        ("exact_dedup", [1, 10_001, 10_004, None]),
        ("simhash_dedup", [1, 2, 10_001, 10_002, 10_004, None]),
    ],
)
def test_filter_stages_drop_only_expected_rows(spark, sample_dir, rows, name, dropped):
    docs_df = create_documents_df(spark, rows, SCHEMA)
    filtered_df = STAGES[name](spark, docs_df, sample_dir)
    before = Counter(docs_df.collect())
    after = Counter(filtered_df.collect())
    assert filtered_df.columns == docs_df.columns
    assert after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        dropped
    )


def test_mixing_upsamples_whole_rows_and_packing_includes_every_copy(
    spark, sample_dir, rows
):
    docs_df = create_documents_df(spark, rows, SCHEMA)
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, sample_dir)
    before = Counter(docs_df.collect())
    after = Counter(mixed_df.collect())
    assert mixed_df.columns == docs_df.columns
    assert before < after <= before + before
    packed = corpus_pipeline.pack_sequences(spark, mixed_df, sample_dir).collect()
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in after.elements()
    )
    assert_no_gaps(packed, 4096)


@pytest.mark.parametrize("name", STAGES)
def test_handles_empty_input(spark, sample_dir, name):
    assert (
        STAGES[name](
            spark, create_documents_df(spark, [], SCHEMA), sample_dir
        ).collect()
        == []
    )


def test_drops_at_least_90_percent_of_toxic_documents(spark, large_sample_dir):
    filtered_df = corpus_pipeline.drop_toxic(
        spark, load(spark, large_sample_dir, "documents"), large_sample_dir
    )
    toxic_df = load(spark, large_sample_dir, "labels").where("toxic = 1")
    assert filtered_df.join(toxic_df, "doc_id").count() <= 0.1 * toxic_df.count()


def test_end_to_end_run_packs_non_toxic_deduplicated_documents(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir).collect()
    copies = Counter(row.doc_id for row in packed if row.piece == 0)
    texts = {
        row.doc_id: row.text for row in load(spark, sample_dir, "documents").collect()
    }
    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, sample_dir)
        .where("predicted = 1")
        .collect()
    }
    assert len({texts[doc_id] for doc_id in copies}) == len(copies) > 0.6 * len(texts)
    assert set(copies.values()) == {1, 2}
    assert toxic_ids and toxic_ids.isdisjoint(copies)
    assert (
        assert_no_gaps(packed, 4096) <= 1.02 * sum(row.length for row in packed) / 4096
    )
