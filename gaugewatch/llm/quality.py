"""Weakly supervised text-quality classifier that needs no labels (Dawid and Skene, 1979; Ratner et al., 2016).

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation (EM) uses their agreement to
estimate each function's accuracy on good and poor documents. The resulting posteriors train a linear scorer over hashed
features, which generalises to documents where the heuristics abstain or are marginally wrong.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.draws import uniform
from gaugewatch.llm.arrays import group_indices, mix_bits, split_batches
from gaugewatch.llm.fitting import minimise_adam, sigmoid
from gaugewatch.llm.frames import bounded_sample, text_or_empty
from gaugewatch.llm.words import Words, byte_lookup_table
from gaugewatch.sources.folders import Folder, materialize_to_parquet

GOOD, SILENT, POOR = 1, 0, -1
FEATURE_BITS = 14
SHORT_WORD_BYTES = 3
RIDGE_PENALTY = 0.02

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_SYMBOL = 16
_WHITESPACE_BYTES = byte_lookup_table(string.whitespace.encode())
_BYTE_CLASSES = np.select(
    [
        _WHITESPACE_BYTES | (np.arange(256) > 127),
        byte_lookup_table(string.ascii_lowercase.encode()),
        byte_lookup_table(string.ascii_uppercase.encode()),
        byte_lookup_table(string.digits.encode()),
        byte_lookup_table(b".,;:!?'\"()-"),
    ],
    [0, _LOWER, _UPPER, _DIGIT, _MARK],
    _SYMBOL,
).astype(np.uint8)


class Tokens(Words):
    """Whitespace-delimited tokens and the per-token features used by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, ~_WHITESPACE_BYTES)
        self.hash = self.hashes()
        self.kinds = np.bitwise_or.reduceat(_BYTE_CLASSES.take(self.data), self.starts)
        self.last_byte = self.data[self.ends - 1]
        self.ends_in_sign = _BYTE_CLASSES[self.last_byte] >= _MARK
        self.has_doubled_sign = self.ends_in_sign & (
            self.data[self.ends - 2] == self.last_byte
        )
        self.is_shouted = (self.kinds & (_LOWER | _UPPER) == _UPPER) & (
            self.lengths > 1
        )
        self.is_plain = (
            (self.kinds & (_DIGIT | _SYMBOL) == 0)
            & ~self.is_shouted
            & ~self.has_doubled_sign
        )
        self.is_short = self.lengths <= SHORT_WORD_BYTES
        self.is_echo = self.hash == self.previous(self.hash)

        bigram_hashes = mix_bits(self.previous(self.hash)) + self.hash
        trigram_hashes = (
            mix_bits(self.previous(bigram_hashes))
            + bigram_hashes
            + self.text_no.view(np.uint64)
        )
        order = np.argsort(trigram_hashes)
        duplicates = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
        self.ends_repeated_phrase = np.zeros(len(order), bool)
        self.ends_repeated_phrase[order[duplicates]] = self.ends_repeated_phrase[
            order[duplicates + 1]
        ] = True

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token within each text, using 0 for the first token."""
        return np.roll(values, 1) * (np.diff(self.text_no, prepend=-1) == 0)


class LabellingFunction(NamedTuple):
    """Labels a text good if the mean of a per-token feature is in range. Abstains below ``min_words`` words."""

    name: str
    value: Callable[[Tokens], np.ndarray]
    low: float
    high: float
    min_words: int

    def vote(self, tokens: Tokens) -> np.ndarray:
        """Return ``GOOD``, ``POOR`` or ``SILENT`` (abstain) for each text."""
        mean = tokens.share(self.value(tokens))
        votes = np.where((self.low <= mean) & (mean <= self.high), GOOD, POOR)
        return np.where(tokens.counts >= self.min_words, votes, SILENT).astype(np.int8)


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", lambda tokens: tokens.is_plain, 0.7, 1, 5),
    LabellingFunction(
        "few_symbols", lambda tokens: tokens.kinds & _SYMBOL > 0, 0, 0.2, 5
    ),
    LabellingFunction("few_capitals", lambda tokens: tokens.is_shouted, 0, 0.3, 5),
    LabellingFunction(
        "few_doubled_signs", lambda tokens: tokens.has_doubled_sign, 0, 0.2, 5
    ),
    LabellingFunction("few_echoes", lambda tokens: tokens.is_echo, 0, 0.25, 8),
    LabellingFunction(
        "few_repeated_phrases", lambda tokens: tokens.ends_repeated_phrase, 0, 0.5, 10
    ),
    LabellingFunction(
        "new_plain_words", lambda tokens: tokens.is_plain & ~tokens.is_echo, 0.65, 1, 8
    ),
    LabellingFunction(
        "function_words",
        lambda tokens: tokens.is_short & tokens.is_plain & ~tokens.is_echo,
        0.08,
        1,
        25,
    ),
    LabellingFunction("punctuation", lambda tokens: tokens.ends_in_sign, 0.02, 0.4, 25),
    LabellingFunction("word_length", lambda tokens: tokens.lengths, 3, 12, 10),
)


class LabelModel(NamedTuple):
    """The prior probability that a document is good, and each labelling function's per-class accuracy."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_poor: np.ndarray

    @classmethod
    def estimate(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> "LabelModel":
        """Run EM on the distinct vote patterns and their counts. Each ``POOR`` vote halves the initial posterior.

        Pseudocounts of two correct votes and one incorrect vote per function and class keep estimates away from 0 and 1.
        """

        def estimate_accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
            return (class_counts @ (votes == label) + 2) / (
                class_counts @ (votes != SILENT) + 3
            )

        posterior = 0.5 ** (votes == POOR).sum(axis=1)
        for _ in range(max_iterations):
            n_good = counts * posterior
            n_poor = counts * (1 - posterior)
            model = cls(
                (n_good.sum() + 2) / (counts.sum() + 3),
                estimate_accuracy(n_good, GOOD),
                estimate_accuracy(n_poor, POOR),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_poor))
        poor_weights = np.log(self.accuracy_on_poor / (1 - self.accuracy_on_good))
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + (votes == GOOD) @ good_weights
            - (votes == POOR) @ poor_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its posteriors."""

    labels: LabelModel
    bias: float
    weights: np.ndarray


def train(documents: DataFrame, max_rows: int = 10_000) -> QualityModel:
    """Estimate the label model from the votes on all rows, and fit the scorer on a sample of at most ``max_rows``.

    Only ``text`` is read, and null is treated as empty. Duplicate rows count towards the votes, but the sample is
    deduplicated by text. If the input is empty, the scorer predicts 0.5 for every text.
    """
    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    votes, counts = _count_vote_patterns(texts)
    label_model = LabelModel.estimate(votes, counts)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = Tokens(batch["text"])
            text_idx, feature_idx, values = _extract_features(tokens)
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            features = {
                "slots": feature_idx.astype(np.int16),
                "values": values.astype(np.float32),
            }
            columns = {
                "key": batch["key"],
                "posterior": label_model.posterior(_build_vote_matrix(tokens)),
            }
            yield pa.record_batch(
                columns
                | {
                    name: pa.ListArray.from_arrays(offsets, features[name])
                    for name in features
                }
            )

    candidates = texts.withColumn("key", F.xxhash64("text"))
    candidates = candidates.where(
        uniform("texts", "key") < 2 * max_rows / max(counts.sum(), 1)
    )
    featurized = candidates.mapInArrow(
        featurize_batches,
        "key long, posterior double, slots array<short>, values array<float>",
    )
    with Folder.for_block(documents.sparkSession, "quality") as scratch:
        sample = bounded_sample(
            materialize_to_parquet(featurized.dropDuplicates(["key"]), scratch),
            max_rows,
            "key",
        ).toArrow()
    return QualityModel(label_model, *_fit(sample))


def score_documents(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score``, ``keep`` flag and label model ``posterior``.

    Null texts and texts without words score 0. Null ids and duplicate rows are scored normally. Other columns are
    ignored. Empty input yields empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = Tokens(batch["text"])
            text_idx, feature_idx, values = _extract_features(tokens)
            logits = model.bias + np.bincount(
                text_idx, model.weights[feature_idx] * values, len(batch)
            )
            scores = sigmoid(logits) * (tokens.counts > 0)
            columns = {
                "doc_id": batch["doc_id"],
                "score": scores,
                "keep": scores >= threshold,
            }
            yield pa.record_batch(
                columns
                | {"posterior": model.labels.posterior(_build_vote_matrix(tokens))}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, keep boolean, posterior double"
    )


def _build_vote_matrix(tokens: Tokens) -> np.ndarray:
    return np.column_stack(
        [labelling_fn.vote(tokens) for labelling_fn in LABELLING_FUNCTIONS]
    )


def _count_vote_patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct vote patterns and their counts. There are at most ``3 ** len(LABELLING_FUNCTIONS)``."""
    names = [labelling_fn.name for labelling_fn in LABELLING_FUNCTIONS]

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                list(_build_vote_matrix(Tokens(batch["text"])).T), names
            )

    pattern_counts = (
        texts.mapInArrow(compute_votes, ", ".join(f"{name} byte" for name in names))
        .groupBy(names)
        .count()
    )
    matrix = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
        -1, len(names) + 1
    )
    return matrix[:, :-1], matrix[:, -1]


def _extract_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash word shapes, shape bigrams and short words into sparse (text index, feature index, value) arrays.

    Each value is the square root of the feature's relative frequency in the text.
    """
    attributes = (
        tokens.kinds,
        tokens.last_byte * tokens.ends_in_sign,
        tokens.has_doubled_sign,
        tokens.is_short,
    )
    shapes = np.ones(len(tokens.hash), np.uint64)
    for attribute in (*attributes, tokens.is_echo, tokens.ends_repeated_phrase):
        shapes = shapes << np.uint64(8) | attribute
    shapes = mix_bits(shapes)
    hashes = np.concatenate(
        [
            shapes,
            mix_bits(tokens.previous(shapes)) - shapes,
            tokens.hash[tokens.is_short],
        ]
    )
    text_idx = np.concatenate(
        [tokens.text_no, tokens.text_no, tokens.text_no[tokens.is_short]]
    )
    buckets = (mix_bits(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    flat_idx, counts = np.unique(text_idx << FEATURE_BITS | buckets, return_counts=True)
    text_idx, feature_idx = np.divmod(flat_idx, 1 << FEATURE_BITS)
    return text_idx, feature_idx, np.sqrt(counts / tokens.counts[text_idx])


def _fit(sample: pa.Table) -> tuple[float, np.ndarray]:
    """Fit a logistic regression using the posteriors as soft labels. Return the bias and weights."""
    posterior = sample["posterior"].to_numpy()
    feature_lists = sample["slots"].combine_chunks()
    row_idx = group_indices(feature_lists.value_lengths().to_numpy())
    feature_idx = feature_lists.flatten().to_numpy().astype(np.intp)
    values = sample["values"].combine_chunks().flatten().to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, weights = params[0], params[1:]
        error = (
            sigmoid(
                bias
                + np.bincount(row_idx, weights[feature_idx] * values, len(posterior))
            )
            - posterior
        )
        return np.append(
            error.sum(),
            np.bincount(feature_idx, error[row_idx] * values, len(weights))
            + RIDGE_PENALTY * weights,
        )

    fitted_params = minimise_adam(
        compute_gradient, start=np.zeros(1 + (1 << FEATURE_BITS)), steps=120, rate=0.2
    )
    return float(fitted_params[0]), fitted_params[1:]
