"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugewatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_strings,
    group_indices,
    concat_ranges,
    split_batches,
)
from gaugewatch.llm.frames import text_or_empty

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 3 << 20
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 2_000


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32).
    The tokenizer file is read on the driver. Set ``by_word`` if the tokenizer discards whitespace and tokenizes each
    word independently: workers then encode each distinct word once, with identical results.

    A null or empty text produces one piece containing only ``eos_token_id``. Rows with null ids and duplicate rows are
    tokenized normally. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in split_batches(batches, BATCH_BYTES):
            token_ids, offsets = (encoder.by_word if by_word else encoder.by_text)(
                batch["text"]
            )
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_tokens,
            )
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_idx = group_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * max_tokens,
    }
    return pa.record_batch(
        columns | {"length": lengths, "ids": to_binary_array(token_ids, lengths)}
    )


class _Encoder:
    """Encodes texts as a flat array of token ids plus per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.string())
        self._spellings = pa.chunked_array([], pa.binary())

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        token_ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(token_ids), lengths_to_offsets(
            [len(ids) for ids in token_ids]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        data, offsets = flatten_strings(
            self._spelled(words.dictionary).take(words.indices)
        )
        return (
            data.view(ID_TYPE),
            offsets[word_lists.offsets.to_numpy()] // ID_TYPE.itemsize,
        )

    def _spelled(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding only cache misses.

        The cache stops growing when full. It needs no eviction because frequent words appear early.
        """
        is_requested = pc.is_in(self._words, vocabulary)
        cache_hits = self._words.filter(is_requested).combine_chunks()
        cache_misses = vocabulary.filter(pc.invert(pc.is_in(vocabulary, cache_hits)))
        new_encodings = [
            self._encoded(cache_misses[start : start + WORDS_PER_CALL])
            for start in range(0, len(cache_misses), WORDS_PER_CALL)
        ]
        encodings = pa.concat_arrays(
            [self._spellings.filter(is_requested).combine_chunks(), *new_encodings]
        )
        if (
            new_encodings
            and self._words.nbytes + self._spellings.nbytes < MAX_CACHE_BYTES
        ):
            self._words = pa.chunked_array([*self._words.chunks, cache_misses])
            self._spellings = pa.chunked_array(
                [*self._spellings.chunks, pa.concat_arrays(new_encodings)]
            )
        return encodings.take(
            pc.index_in(vocabulary, pa.concat_arrays([cache_hits, cache_misses]))
        )

    def _encoded(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(np.array(encoding.ids, ID_TYPE), lengths)
