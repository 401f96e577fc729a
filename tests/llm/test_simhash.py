import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64

from gaugewatch.llm.bit_slices import find_close_pairs
from gaugewatch.llm.simhash import link_fingerprints, find_near_duplicates
from tests.llm.corpora import create_documents_df, edge_case_rows, random_text


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    bit_columns = zip(
        *(
            f"{xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        ),
        strict=True,
    )
    return to_int64(
        int(
            "0"
            + "".join(
                "01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns
            ),
            2,
        )
    )


def reference_near_dedup(rows):
    clusters = []
    for fingerprint in {fingerprint for _, fingerprint in rows}:
        linked = [
            cluster
            for cluster in clusters
            if any(hamming_distance(fingerprint, other) <= 4 for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in linked] + [
            {fingerprint}.union(*linked)
        ]
    for cluster in clusters:
        members = [row for row in rows if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)


def flip_random_bits(rng, value, n_bits, among=64):
    return to_int64(value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits)))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_find_close_pairs_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [
        flip_random_bits(rng, rng.choice([0, -1, 12345]), rng.randint(0, 6))
        for _ in range(300)
    ]
    bucket_ends = [
        min(end for end in (1, 64, 65, 130, 300) if end > i) for i in range(300)
    ]
    batches = find_close_pairs(np.array(fingerprints), np.array(bucket_ends), radius)
    actual = [pair for batch in batches for pair in zip(*batch, strict=True)]
    pairs = ((i, j) for i in range(300) for j in range(i + 1, bucket_ends[i]))
    assert sorted(actual) == [
        pair
        for pair in pairs
        if hamming_distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= radius
    ]


def test_near_duplicates_match_reference_including_edge_cases(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 150)
    texts = [
        long_text,
        long_text + " Coda.",
        long_text.replace(" ", "\t "),
        "One",
        "oNE",
        "É b c",
        "é b c",
        "a b c d e",
        "a\u00a0b",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = Counter(
        map(tuple, find_near_duplicates(create_documents_df(spark, rows)).collect())
    )
    assert actual == Counter(
        reference_near_dedup(
            [(doc_id, reference_simhash(text)) for doc_id, text in rows]
        )
    )
    assert (1, reference_simhash(texts[1]), 0) in actual


def test_small_tiles_preserve_links_for_chains_skewed_buckets_and_duplicates(spark):
    rng = random.Random(5)
    fingerprints = [to_int64(rng.getrandbits(64))]
    for _ in range(120):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.choice([4, 4, 4, 5]))
        )
    fingerprints += [
        flip_random_bits(rng, 0, rng.randint(3, 9), among=24) for _ in range(250)
    ] + [fingerprints[7]] * 200
    rows = list(
        zip(rng.sample(range(5000), len(fingerprints)), fingerprints, strict=True)
    )
    actual_df = link_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), 4, tile_rows=32
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        reference_near_dedup(rows)
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
