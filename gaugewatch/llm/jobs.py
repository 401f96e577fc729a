"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads ``documents`` and, where needed, ``labels``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.llm import mixing, quality, toxicity
from gaugewatch.llm.exact_dedup import deduplicate_corpus
from gaugewatch.llm.packing import pack_pieces
from gaugewatch.llm.repeats import remove_repeated_substrings
from gaugewatch.llm.simhash import find_near_duplicates
from gaugewatch.llm.tokenizing import tokenize_documents
from gaugewatch.sources.catalog import load

MIN_DUPLICATE_BYTES = 200
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3

EXACT_DEDUP_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        load(spark, data_dir, "documents"), MIN_DUPLICATE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's placement and token id checksum."""
    pieces = tokenize_with_defaults(load(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its transitive near-duplicate cluster."""
    clustered = find_near_duplicates(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return mix_with_defaults(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding 25% of the labels out of training."""
    documents = load(spark, data_dir, "documents")
    scored = toxicity.score_documents(
        documents, train_default_toxicity_model(documents, data_dir), TOXICITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "offending"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id and size of each document's exact-duplicate group, after normalising whitespace."""
    dedup_results = deduplicate_corpus(load(spark, data_dir, "documents"))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weakly supervised quality model and return each document's score and keep flag."""
    documents = load(spark, data_dir, "documents")
    return quality.score_documents(documents, quality.train(documents))


def tokenize_with_defaults(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_documents`` with the default tokenizer, loaded from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(
        documents, tokenizer_path, END_ID, SEQUENCE_TOKENS, by_word=True
    )


def mix_with_defaults(documents: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with the default weights and budget."""
    return mixing.mix_sources(
        mixing.measure_documents(documents),
        mixing.cyclic_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def train_default_toxicity_model(
    documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train(
        documents,
        load(documents.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
