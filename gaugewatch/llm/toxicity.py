"""Toxicity detection with noisy-OR multiple-instance learning (Maron and Lozano-Pérez, 1998; Viola et al., 2005).

Each word and stem feature adds to the odds that its sentence is toxic, and a document is clean only if all its
sentences are. Training needs only document-level labels, while sentence scores still locate the toxic content.
A sentence with no model features scores 0, so length alone never makes a text toxic.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.arrays import (
    lengths_to_offsets,
    group_indices,
    mix_bits,
    split_batches,
)
from gaugewatch.llm.fitting import minimise_adam, sigmoid
from gaugewatch.llm.frames import bounded_sample, broadcast_if_small, text_or_empty
from gaugewatch.llm.words import Words, byte_lookup_table
from gaugewatch.sources.folders import Folder, materialize_to_parquet

STEM_BYTES = (4, 5, 6)
FEATURE_BITS = 40
# Priors: the log odds that a feature is offensive, the fraction of documents containing an offensive feature that are
# labelled toxic, and the variance of a feature's log odds around its count-based estimate.
PRIOR_LOG_ODDS = -11.0
OFFENSIVE_PRECISION = 0.95
PRIOR_VARIANCE = 8.0
# Documents are not independent, so cap both the effective number of toxic documents and the count-based log odds.
# A higher weight can only come from fitting the labels.
MAX_EFFECTIVE_DOCUMENTS = 400
MAX_PRIOR_LOG_ODDS = 2.0
BASE_LOG_ODDS = -5.0
# Features below this weight are mostly noise. None flags a sentence alone, but together they could flag a very long text.
MIN_WEIGHT = -1.5
_SENTENCE_ENDS = ".!?\n"
_WORD_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_SENTENCES_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("text", pa.string()), ("score", pa.float64())])
)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier over hashed features.

    Each weight is the log odds that a sentence with only that feature is toxic. ``document_bias`` is the log odds for
    a document with no features.
    """

    features: np.ndarray
    weights: np.ndarray
    document_bias: float

    def judge(self, text: Column, sentence_threshold: float = 0.3) -> Column:
        """Return a struct of the text's ``score`` and its ``offending`` sentences.

        Offending sentences score at least ``sentence_threshold``. Each has a ``start`` offset in code points, ``text``
        and ``score``. A null or empty text gets the base rate.
        """

        @F.arrow_udf(
            "score double, offending array<struct<start: long, text: string, score: double>>"
        )
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._judged(batch["text"], sentence_threshold) for batch in batches]
            )

        return score_texts(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def _judged(self, texts: pa.Array, sentence_threshold: float) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(self.features)
        odds = np.bincount(
            sentence_idx, np.exp(self.weights)[feature_idx], len(sentences.text_no)
        )
        hazard = np.bincount(sentences.text_no, np.log1p(odds), len(texts))
        scores = odds / (1 + odds)
        offending = [[] for _ in range(len(texts))]
        flagged = np.flatnonzero(scores >= sentence_threshold)
        text_groups = np.unique(
            sentences.text_no[flagged], return_index=True, return_counts=True
        )
        for text_idx, group_start, count in zip(*text_groups, strict=True):
            sentence_texts = re.split(
                f"(?<=[{_SENTENCE_ENDS}])", texts[text_idx].as_py()
            )
            starts, flagged_in_text = [
                0,
                *accumulate(map(len, sentence_texts)),
            ], flagged[group_start : group_start + count]
            scored_positions = zip(
                sentences.place[flagged_in_text], scores[flagged_in_text], strict=True
            )
            offending[text_idx] = [
                (starts[position], sentence_texts[position], score)
                for position, score in scored_positions
            ]
        document_scores = -np.expm1(-hazard - np.logaddexp(0, self.document_bias))
        return pa.StructArray.from_arrays(
            [document_scores, pa.array(offending, _SENTENCES_TYPE)],
            ["score", "offending"],
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train on a sample of at most ``max_rows`` documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Spark counts the sample's features and selects the top ``max_features`` by likelihood ratio; only their occurrences
    are collected for fitting. Null labels and ids are skipped, and conflicting labels resolve to toxic. Duplicate
    documents count separately, and null text is treated as empty. Without toxic examples, the model flags nothing.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    with Folder.for_block(documents.sparkSession, "toxicity") as temp_dir:
        matched_labels = doc_labels.join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = broadcast_if_small(
            materialize_to_parquet(
                bounded_sample(matched_labels, max_rows, "doc_id"), temp_dir
            ),
            9,
        )
        sample = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        sample = sample.select(
            "toxic", F.make_valid_utf8(text_or_empty()).alias("text")
        )
        n_toxic, n_rows = sampled_labels.agg(F.count_if("toxic"), F.count("*")).first()
        toxic_rate = (n_toxic + 1) / (n_rows + 2)
        candidates = _select_candidate_features(
            sample, toxic_rate, max_features
        ).toArrow()
        features = candidates["feature"].to_numpy()
        bags = _build_feature_bags(sample, features).toArrow()
    return _fit(features, _estimate_prior_log_odds(candidates, bags, toxic_rate), bags)


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` sentences.

    A null or empty text gets the base rate. Rows with null ids and duplicate rows are scored normally. Other columns
    are ignored, and empty input produces empty output.
    """
    scored = documents.select(
        "doc_id", model.judge(F.col("text"), threshold).alias("judged")
    )
    predicted = (F.col("judged.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "judged.score", predicted.alias("predicted"), "judged.offending"
    )


class _Sentences:
    """Sentences in a batch of texts, with their text index, position and features. Skips sentences without words."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
        words = Words(normalized, _WORD_BYTES)
        sentence_ends = np.flatnonzero(
            byte_lookup_table(_SENTENCE_ENDS.encode()).take(words.data)
        )
        n_words = np.diff(np.searchsorted(words.starts, sentence_ends), prepend=0)
        nonempty_idx = np.flatnonzero(n_words)
        self.text_no = (
            np.searchsorted(words.offsets, sentence_ends[nonempty_idx], "right") - 1
        )
        self.place = (
            nonempty_idx - np.searchsorted(sentence_ends, words.offsets)[self.text_no]
        )

        hashes = words.hashes()
        first_word_idx = lengths_to_offsets(n_words[nonempty_idx])[:-1]
        stem_hashes = [
            words.hashes(size) * np.uint64(2 * size + 1) for size in STEM_BYTES
        ]
        self.feature = (
            np.concatenate([hashes, *stem_hashes]) >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)
        self.feature_sentence = np.tile(
            group_indices(n_words[nonempty_idx]), 1 + len(stem_hashes)
        )

        # MinHash over word bigrams, so a sentence has the same sketch as most of its near-duplicates.
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[first_word_idx] = 0
        self.sketch = np.minimum.reduceat(
            mix_bits(mix_bits(prev_hashes) + hashes), first_word_idx
        ).view(np.int64)

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, index into ``features``) pairs as two arrays."""
        feature_idx = (
            pc.index_in(self.feature, pa.array(features)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(feature_idx >= 0)
        return tuple(
            np.unique([self.feature_sentence[matches], feature_idx[matches]], axis=1)
        )


def _log_likelihood_ratio(
    n_toxic: Column | np.ndarray, n_clean: Column | np.ndarray, toxic_rate: float
) -> Column | np.ndarray:
    """Return the log-likelihood ratio of a feature being offensive versus neutral, given its document counts by label."""
    per_toxic, per_clean = np.log(
        [OFFENSIVE_PRECISION / toxic_rate, (1 - OFFENSIVE_PRECISION) / (1 - toxic_rate)]
    )
    return n_toxic * float(per_toxic) + n_clean * float(per_clean)


def _select_candidate_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> DataFrame:
    """Return the top features by positive log-likelihood ratio, with their ``toxic`` and ``clean`` document counts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 21):
            sentences = _Sentences(batch["text"])
            pairs = np.sort(
                sentences.feature * len(batch)
                + sentences.text_no[sentences.feature_sentence]
            )
            features, text_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], len(batch)
            )
            group_starts = np.flatnonzero(np.diff(features, prepend=-1))
            n_toxic = np.add.reduceat(
                batch["toxic"].cast(pa.int64()).to_numpy()[text_idx], group_starts
            )
            n_clean = np.diff(group_starts, append=len(features)) - n_toxic
            yield pa.record_batch(
                {"feature": features[group_starts], "toxic": n_toxic, "clean": n_clean}
            )

    counts = sample.mapInArrow(count_features, "feature long, toxic long, clean long")
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    log_ratio = _log_likelihood_ratio(F.col("toxic"), F.col("clean"), toxic_rate)
    return (
        counts.where(log_ratio > 0)
        .orderBy(log_ratio.desc(), "feature")
        .limit(max_features)
    )


def _build_feature_bags(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Build one bag per document: its label, plus the feature indices and sketch of each sentence with a feature."""

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences = _Sentences(batch["text"])
            sentence_idx, feature_idx = sentences.occurrences(features)
            matched_sentences, group_starts = np.unique(sentence_idx, return_index=True)
            instances = pa.ListArray.from_arrays(
                np.append(group_starts, len(feature_idx)), feature_idx.astype(np.int32)
            )
            bag_offsets = np.searchsorted(
                sentences.text_no[matched_sentences], np.arange(len(batch) + 1)
            )
            list_columns = [
                pa.ListArray.from_arrays(bag_offsets, values)
                for values in (instances, sentences.sketch[matched_sentences])
            ]
            yield pa.record_batch(
                [batch["toxic"], *list_columns], ["toxic", "instances", "sketches"]
            )

    return sample.mapInArrow(
        build_bags, "toxic boolean, instances array<array<int>>, sketches array<long>"
    )


def _flatten_bags(bags: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index of each sentence, and the sentence and feature indices of each occurrence."""
    instances = bags["instances"].combine_chunks()
    bag_idx, instance_idx = (
        group_indices(lists.value_lengths().to_numpy())
        for lists in (instances, instances.flatten())
    )
    return bag_idx, instance_idx, instances.flatten().flatten().to_numpy()


def _estimate_prior_log_odds(
    candidates: pa.Table, bags: pa.Table, toxic_rate: float
) -> np.ndarray:
    """Estimate each candidate's log odds from counts alone. Duplicate sentences in toxic documents count once."""
    toxic_bags = bags.filter(bags["toxic"])
    _, instance_idx, feature_idx = _flatten_bags(toxic_bags)
    deduped_feature_idx, _ = np.unique(
        [
            feature_idx,
            toxic_bags["sketches"].combine_chunks().flatten().to_numpy()[instance_idx],
        ],
        axis=1,
    )
    n_toxic = np.minimum(
        candidates["toxic"].to_numpy(),
        np.bincount(deduped_feature_idx, minlength=len(candidates)),
    )
    count_weight = MAX_EFFECTIVE_DOCUMENTS / max(
        len(toxic_bags), MAX_EFFECTIVE_DOCUMENTS
    )
    log_ratio = count_weight * _log_likelihood_ratio(
        n_toxic, candidates["clean"].to_numpy(), toxic_rate
    )
    return np.minimum(PRIOR_LOG_ODDS + log_ratio, MAX_PRIOR_LOG_ODDS)


def _fit(
    features: np.ndarray, prior_log_odds: np.ndarray, bags: pa.Table
) -> ToxicityModel:
    """Fit the noisy-OR model by MAP estimation, with a Gaussian prior centred on each feature's ``prior_log_odds``.

    Without the prior, an offensive word that only ever co-occurs with other offensive words would get no weight.
    """
    is_toxic, (bag_idx, instance_idx, feature_idx) = bags[
        "toxic"
    ].to_numpy(), _flatten_bags(bags)
    prior = np.append(BASE_LOG_ODDS, prior_log_odds)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, feature_odds = params[0], np.exp(params[1:])
        odds = np.bincount(instance_idx, feature_odds[feature_idx], len(bag_idx))
        hazard = np.logaddexp(0, bias) + np.bincount(
            bag_idx, np.log1p(odds), len(is_toxic)
        )
        bag_grad = 1 + is_toxic / np.expm1(-hazard)
        feature_grad = (
            np.bincount(
                feature_idx,
                (bag_grad[bag_idx] / (1 + odds))[instance_idx],
                len(features),
            )
            * feature_odds
        )
        return (
            np.append(bag_grad.sum() * sigmoid(bias), feature_grad)
            + (params - prior) / PRIOR_VARIANCE
        )

    fitted_params = minimise_adam(compute_gradient, start=prior, steps=200, rate=0.2)
    meets_min_weight = fitted_params[1:] >= MIN_WEIGHT
    return ToxicityModel(
        features[meets_min_weight],
        fitted_params[1:][meets_min_weight],
        float(fitted_params[0]),
    )
