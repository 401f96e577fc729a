import os
import pickle
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugewatch.llm.packing import OpenBins, pack_pieces, assemble_sequences
from gaugewatch.llm.tokenizing import tokenize_documents
from tests.llm.corpora import create_documents_df, edge_case_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_best_fit_packing(lengths, capacity, max_open):
    bin_loads = []
    for length in lengths:
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        offset = max(candidate_loads, default=0)
        if candidate_loads:
            bin_loads.remove(offset)
        elif len(bin_loads) == max_open and length < capacity:
            bin_loads.remove(max(bin_loads))
        if offset + length < capacity:
            bin_loads.append(offset + length)
        yield offset


def assert_no_gaps(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_open_bins_selects_best_fit_and_evicts_fullest_bin(lengths, max_open):
    bins = OpenBins(12, max_open)
    assert [bins.place(length)[1] for length in lengths] == list(
        reference_best_fit_packing(lengths, 12, max_open)
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    # Synthetic texts covering whitespace, combining marks, final sigmas and a special token.
    texts = [
        "It's  ΟΔΟΣ e\u0301 \u0301e\u00a0x\x1cy\x0bz",
        "a<|endoftext|>b 12 İ 😀",
        "a " * 63,
        "a " * 64,
        "z" * 5000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for index, piece in enumerate(
            np.split(token_ids, range(64, len(token_ids), 64))
        ):
            expected[doc_id, index, index * 64, len(piece), piece.tobytes()] += 1
    pieces_df = tokenize_documents(
        create_documents_df(spark, rows), get_tokenizer_path(name), 1, 64, by_word
    )
    assert Counter(map(tuple, pieces_df.collect())) == expected


def test_packing_is_efficient_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(4, 1)) + 1, 512))
        for doc_id in range(6000)
    ]
    rows += [(None, None, 7), (1, 1, None), rows[0], rows[0]]
    pieces_df = create_documents_df(spark, rows, PIECE_SCHEMA)
    packed = pack_pieces(pieces_df, 512, open_bins=64, lane_sequences=300).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert assert_no_gaps(packed, 512) <= 1.01 * sum(row[2] or 0 for row in rows) / 512
    assert Counter(
        pack_pieces(
            pieces_df.repartition(5), 512, open_bins=64, lane_sequences=300
        ).collect()
    ) == Counter(packed)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    rows = [(doc_id, "one two three " * doc_id) for doc_id in range(30)]
    packed_df = pack_pieces(
        tokenize_documents(
            create_documents_df(spark, rows),
            get_tokenizer_path("word_bpe_49k.json"),
            1,
            32,
            True,
        ),
        32,
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert ids_by_sequence[piece.sequence_id][4 * piece.offset :].startswith(
            piece.ids
        )


def test_duplicate_pieces_are_packed_into_different_sequences(spark):
    packed_df = pack_pieces(
        create_documents_df(
            spark, [(doc_id, 0, 4) for doc_id in range(50)] * 2, PIECE_SCHEMA
        ),
        8,
    )
    assert packed_df.select("doc_id", "sequence_id").distinct().count() == 100


def test_tokenizer_broadcast_does_not_require_package_on_executors(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    tokenize_documents(
        create_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1
    )
    assert broadcast_values and b"gaugewatch" not in pickle.dumps(broadcast_values)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_documents(
                create_documents_df(spark, []),
                get_tokenizer_path("word_bpe_49k.json"),
                1,
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 0 and 8"):
        pack_pieces(create_documents_df(spark, [(1, 0, 9)], PIECE_SCHEMA), 8)
