import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugewatch.functions.draws import uniform
from gaugewatch.llm.mixing import cyclic_weights, measure_documents, mix_sources
from tests.llm.corpora import create_documents_df, edge_case_rows

DOCUMENT_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"Z": 10, "a": 100, "b": 1000, "é": 390, None: 500}
    rows = [
        (doc_id, source, size, 1.0)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    mixed = mix_sources(
        create_documents_df(spark, rows, DOCUMENT_METRICS_SCHEMA),
        cyclic_weights([5, 2, 1]),
        share=1.5,
    ).collect()
    # With a 3000-word budget, Z, a and é are capped first; the null source is capped once the remaining 2000 are split 2:1.
    assert {row.source: row.target for row in mixed} == {
        "Z": 20,
        "a": 200,
        "b": 1000,
        "é": 780,
        None: 1000,
    }
    assert all(row.taken == row.target for row in mixed)


@pytest.mark.parametrize("share", [0.3, 1.4])
def test_partial_epoch_samples_prefix_in_quality_weighted_key_order(spark, share):
    rng = random.Random(6)
    rows = [
        (doc_id, "web", rng.randint(1, 60), rng.choice([0.2, 1.0]))
        for doc_id in range(3000)
    ]
    df = create_documents_df(spark, rows, DOCUMENT_METRICS_SCHEMA)
    copies = {
        row.doc_id: row.copies
        for row in mix_sources(df.repartition(3), cyclic_weights([1]), share).collect()
    }

    remaining_budget = share % 1 * sum(row[2] for row in rows)
    for row in df.orderBy(
        -F.log(uniform("mix", "doc_id")) / F.col("quality")
    ).collect():
        assert copies[row.doc_id] == int(share) + (row["size"] / 2 < remaining_budget)
        remaining_budget -= row["size"]
    sampled_by_quality = Counter(
        quality for doc_id, _, _, quality in rows if copies[doc_id] > share
    )
    assert sampled_by_quality[1.0] > 3 * sampled_by_quality[0.2] > 0


def test_handles_edge_case_rows(spark):
    texts = [*edge_case_rows(), (1, "BUY!! now $$$ or\x0bnever")]
    rows = [(doc_id, text, None if text else "blank") for doc_id, text in texts]
    metrics_df = measure_documents(
        create_documents_df(spark, rows, "doc_id long, text string, source string")
    )
    assert metrics_df.where("doc_id = 1").select("size", "quality").first() == (5, 0.6)
    invalid_metrics_df = spark.createDataFrame(
        [(2, None, None, None), (3, None, 4, math.nan), (4, None, 4, -1.0)],
        DOCUMENT_METRICS_SCHEMA,
    )
    mixed = mix_sources(
        metrics_df.unionByName(invalid_metrics_df), cyclic_weights([1]), share=1.5
    ).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    ] + [(2, 0), (3, 4), (4, 4)]
    assert Counter((row.doc_id, row["size"]) for row in mixed) == Counter(
        expected_sizes
    )
    assert all(
        row.copies in ((0,) if row.source == "blank" else (1, 2)) for row in mixed
    )


def test_oversized_budget_uses_max_epochs_and_skips_zero_weight_sources(spark):
    rows = [(1, "a", 5, 1.0), (2, "b", 7, 1.0), (3, "c", 9, 1.0)]
    mixed_df = mix_sources(
        create_documents_df(spark, rows, DOCUMENT_METRICS_SCHEMA),
        cyclic_weights([1, 0, 3]),
        share=9,
        max_epochs=3,
    )
    assert sorted((row.doc_id, row.copies) for row in mixed_df.collect()) == [
        (1, 3),
        (2, 0),
        (3, 3),
    ]


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            create_documents_df(spark, [], DOCUMENT_METRICS_SCHEMA), cyclic_weights([1])
        ).collect()
        == []
    )
