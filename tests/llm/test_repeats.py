import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugewatch.llm import anchors
from gaugewatch.llm.difference_cover import build_suffix_array
from gaugewatch.llm.repeats import remove_repeated_substrings
from tests.llm.corpora import create_documents_df, edge_case_rows, random_text


def reference_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removed[i : i + min_length] = True
        runs = (
            list(offsets)
            for is_removed, offsets in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        )
        spans = tuple((offsets[0], offsets[-1] + 1) for offsets in runs)
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_reference(spark, rows, min_length, **options):
    actual = remove_repeated_substrings(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    )
    assert actual == Counter(reference_remove_repeats(rows, min_length))


@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, 3_000_000]), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@given(st.text("ab", min_size=12, max_size=90), st.integers(1, 12))
def test_equal_windows_share_anchor_and_self_repeating_runs_are_periodic(text, width):
    data = np.frombuffer(text.encode(), np.uint8)
    runs = anchors.find_anchor_runs(
        data, anchors.valid_window_mask(np.array([0, len(data)]), 12), 12, width
    )
    run_by_offset = np.repeat(np.arange(len(runs.start)), runs.n_bytes - 11)
    assert len(run_by_offset) == len(text) - 11
    for offset, run in enumerate(run_by_offset):
        first_offset = text.index(text[offset : offset + 12])
        assert runs.anchor[run_by_offset[first_offset]] == runs.anchor[run]
        assert (
            first_offset == offset
            or run_by_offset[first_offset] != run
            or runs.periodic[run]
        )


def test_boundaries_overlaps_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold, too_short, split_text, repeated = (
        rng.randbytes(150).hex()[:size] for size in (200, 199, 300, 250)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        at_threshold,
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        f"{repeated} and {repeated}",
        "x" * 200,
        "y" * 201,
        "ab " * 30_000,
    ]
    texts += [
        f"é{repeated[::-1]}é",
        f"ũ{repeated[::-1]}è",
        "\0" * 150 + "z" * 60,
        "\0" * 150 + "z" * 50,
    ]
    assert_matches_reference(spark, [*enumerate(texts), *edge_case_rows()], 200)


def test_frequent_passage_is_split_across_shards(spark):
    rng = random.Random(2)
    passage = random_text(rng, 2)
    short_line = "a line just under the limit"

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    rows = [
        (
            doc_id,
            random_padding() + rng.choice([passage, short_line]) + random_padding(),
        )
        for doc_id in range(300)
    ]
    assert_matches_reference(spark, rows, 32, shard_bytes=1024)


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_empty_or_too_short_input(spark, rows):
    assert_matches_reference(spark, rows, 200)
