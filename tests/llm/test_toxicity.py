"""Toxicity classifier tests. The toxic words are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from gaugewatch.llm import toxicity
from tests.llm.corpora import create_documents_df, edge_case_rows, random_sentence

TOXIC_WORDS = ["grubnox", "snarfwit", "ÿarg", "blorticious"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_document(rng, is_toxic):
    sentences = [random_sentence(rng) for _ in range(rng.randint(1, 40))]
    index = rng.randrange(len(sentences))
    if is_toxic:
        sentences[index] = sentences[index].replace(
            " ", f" {rng.choice(TOXIC_WORDS)} ", 1
        )
    return " ".join(sentences), sentences[index] if is_toxic else None


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    return [make_document(rng, rng.random() < 0.2) for _ in range(900)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(corpus[doc_id][1] is not None)) for doc_id in range(600)]
    labels += [(None, 1), (700, None), (5000, 1), *labels[:20]]
    rows = [
        (doc_id, text) for doc_id, (text, _) in enumerate(corpus)
    ] + edge_case_rows()
    return toxicity.train(
        create_documents_df(spark, rows),
        create_documents_df(spark, labels + [(10_000, 0)], LABEL_SCHEMA),
        max_rows=500,
    )


def test_model_trained_on_document_labels_finds_held_out_toxic_sentences(
    spark, corpus, model
):
    rows = [(doc_id, corpus[doc_id][0]) for doc_id in range(600, 900)]
    for row in toxicity.score_documents(
        create_documents_df(spark, rows), model
    ).collect():
        text, toxic_sentence = corpus[row.doc_id]
        assert row.predicted == (toxic_sentence is not None)
        assert [sentence.text.strip() for sentence in row.offending] == (
            [toxic_sentence] if toxic_sentence else []
        )
        assert all(
            text[sentence.start :].startswith(sentence.text)
            for sentence in row.offending
        )


def test_sentence_scores_combine_with_noisy_or(spark, model):
    text = "É fine one!\n\nYou “ŸARG”... Snarfwits? the end"
    [row] = toxicity.score_documents(
        create_documents_df(spark, [(1, text)]), model, threshold=0
    ).collect()
    assert [(sentence.start, sentence.text) for sentence in row.offending] == [
        (0, "É fine one!"),
        (13, "You “ŸARG”."),
        (26, " Snarfwits?"),
        (37, " the end"),
    ]
    assert row.offending[1].score > 0.5 > row.offending[0].score
    non_toxic_prob = math.prod(1 - sentence.score for sentence in row.offending) / (
        1 + math.exp(model.document_bias)
    )
    assert row.score == pytest.approx(1 - non_toxic_prob)


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    rows = [*edge_case_rows(), (1, edge_case_rows()[3][1] + " grubnox")]
    actual = toxicity.score_documents(create_documents_df(spark, rows), model).collect()
    assert Counter((row.doc_id, row.predicted) for row in actual) == Counter(
        (doc_id, doc_id == 1) for doc_id, _ in rows
    )
    assert all(0 < row.score <= 1 for row in actual)


def test_untrained_model_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = toxicity.train(
        empty_df, create_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert toxicity.score_documents(empty_df, untrained_model).collect() == []
    assert not any(
        row.predicted
        for row in toxicity.score_documents(
            create_documents_df(spark, edge_case_rows()), untrained_model
        ).collect()
    )
