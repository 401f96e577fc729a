"""Quality classifier tests. The low-quality documents are synthetic, deliberately corrupted text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugewatch.llm import quality
from tests.llm.corpora import create_documents_df, edge_case_rows, random_text

CORRUPTIONS = [
    lambda word: word.upper() + "!!",
    lambda word: word + "###",
    lambda word: " ".join([word] * 9),
    lambda word: word + " |",
]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    texts = [random_text(rng, rng.randint(4, 30)) for _ in range(700)]
    corrupted = {
        i: " ".join(map(rng.choice(CORRUPTIONS), texts[i].split()))
        for i in rng.sample(range(700), 140)
    }
    return [
        (i, corrupted.get(i, text), i not in corrupted) for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return quality.train(
        create_documents_df(
            spark, [row[:2] for row in corpus[:500]] + edge_case_rows()
        ),
        max_rows=400,
    )


@given(st.lists(st.text("aaaab é\n", max_size=40), min_size=1))
def test_token_hashes_match_iff_tokens_are_equal(texts):
    tokens = quality.Tokens(pa.array(texts))
    words = [word for text in texts for word in text.split()]
    assert tokens.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, tokens.hash.tolist(), strict=True)))
        == len(set(words))
        == len(set(tokens.hash.tolist()))
    )


def test_em_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(13)
    good_accuracy = np.array([0.95, 0.9, 0.7, 0.99, 0.5])
    poor_accuracy = np.array([0.9, 0.6, 0.85, 0.4, 0.5])
    true_labels = np.where(rng.random((100_000, 1)) < 0.75, quality.GOOD, quality.POOR)
    is_correct = rng.random((100_000, 5)) < np.where(
        true_labels == quality.GOOD, good_accuracy, poor_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((100_000, 5)) < 0.8
    )
    label_model = quality.LabelModel.estimate(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert np.hstack(label_model) == pytest.approx(
        np.hstack([0.75, good_accuracy, poor_accuracy]), abs=0.02
    )


def test_classifies_held_out_documents(spark, corpus, model):
    actual = quality.score_documents(
        create_documents_df(spark, [row[:2] for row in corpus[500:]]), model
    ).collect()
    assert sorted((row.doc_id, row.keep, row.posterior > 0.5) for row in actual) == [
        (doc_id, is_good, is_good) for doc_id, _, is_good in corpus[500:]
    ]


def test_classifier_decides_when_heuristics_abstain(spark, model):
    short_docs_df = create_documents_df(
        spark, [(1, "BUY!! NOW!!"), (2, "Kale of the mino.")]
    )
    actual = sorted(quality.score_documents(short_docs_df, model).collect())
    assert [row.keep for row in actual] == [False, True]
    assert [row.posterior for row in actual] == pytest.approx([model.labels.prior] * 2)


def test_edge_case_rows(spark, model):
    actual = quality.score_documents(
        create_documents_df(spark, edge_case_rows()), model
    ).collect()
    expected = [
        (doc_id, bool(text and text.strip())) for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.keep) for row in actual) == Counter(expected)


def test_empty_input(spark):
    untrained_model = quality.train(create_documents_df(spark, []))
    assert (
        quality.score_documents(
            create_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
    assert (
        quality.score_documents(
            create_documents_df(spark, [(1, "word")]), untrained_model
        )
        .first()
        .score
        == 0.5
    )
