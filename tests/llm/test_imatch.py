import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugewatch.llm import imatch
from tests.llm.corpora import create_documents_df, edge_case_rows, random_text


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def hash_codes(codes):
    digest = 42
    for code in sorted(codes):
        digest = xxh64_intdigest(code.to_bytes(4, "little"), digest)
    return digest


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return [
        (doc_id, random_text(rng, rng.choice([8, 30, 100]))) for doc_id in range(120)
    ] + edge_case_rows()


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return imatch.build_lexicon(create_documents_df(spark, rows))


def test_lexicon_and_fingerprints_match_python_reference(spark, rows, lexicon):
    doc_frequencies = Counter(term for _, text in rows for term in extract_terms(text))
    mid_idf_terms = {
        term
        for term, count in doc_frequencies.items()
        if 0.2 <= math.log(len(rows) / count, len(rows)) <= 0.8
    }
    code_by_hash = {row.term % 2**64: row.code for row in lexicon.collect()}
    code_by_term = {
        term: code_by_hash[xxh64_intdigest(term.encode(), 42)] for term in mid_idf_terms
    }
    assert len(code_by_term) == len(code_by_hash) > 1000

    def reference_fingerprint(text):
        doc_codes = sorted(
            code_by_term[term] for term in extract_terms(text) & mid_idf_terms
        )
        subsets = defaultdict(list)
        for code in doc_codes:
            subsets[code >> imatch.TERM_BITS].append(code)
        full_signature = (
            hash_codes(doc_codes)
            if doc_codes
            else xxh64_intdigest((text or "").encode(), 42)
        )
        return " ".join(
            f"{signature:X}"
            for signature in [
                full_signature,
                *(hash_codes(subset) >> 32 for subset in subsets.values()),
            ]
        )

    actual = imatch.compute_fingerprints(
        create_documents_df(spark, rows), lexicon
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )


def test_similarity_decreases_with_edit_size(spark, rows, lexicon):
    def make_variants(text, other_text):
        edit_length = len(text) // 4
        return (
            text,
            " ".join(text.upper().split()[::-1]) + " the unheardof",
            text[:-edit_length] + other_text[:edit_length],
            other_text,
        )

    texts = [
        text
        for doc_id in range(60)
        for text in make_variants(rows[doc_id][1], rows[doc_id + 1][1])
    ]
    fingerprints_df = imatch.compute_fingerprints(
        create_documents_df(spark, list(enumerate(texts))), lexicon
    )
    pairs_df = fingerprints_df.join(
        fingerprints_df.toDF("first_id", "original"),
        F.expr("first_id = doc_id - doc_id % 4"),
    )
    scores = [
        row[0]
        for row in pairs_df.orderBy("doc_id")
        .select(imatch.fingerprint_similarity("original", "fingerprint"))
        .collect()
    ]
    assert set(scores[0::4] + scores[1::4]) == {1.0}
    assert all(
        1 > edited > 0.15 > unrelated
        for edited, unrelated in zip(scores[2::4], scores[3::4], strict=True)
    )


@pytest.mark.parametrize("few", [[], [(1, "only one")]])
def test_handles_empty_and_single_document_corpora(spark, few):
    df = create_documents_df(spark, few)
    assert imatch.compute_fingerprints(
        df, imatch.build_lexicon(df)
    ).dropna().count() == len(few)
