"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and sequence packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. All but the last preserve
the input schema and return input rows unmodified. Every stage treats null text as empty, treats rows with null or
duplicate ids as separate documents, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.llm import jobs
from gaugewatch.llm.exact_dedup import deduplicate_corpus
from gaugewatch.llm.frames import broadcast_if_small, wrap_with_unique_ids
from gaugewatch.llm.packing import pack_pieces
from gaugewatch.llm.simhash import find_near_duplicates
from gaugewatch.sources.catalog import load
from gaugewatch.sources.folders import Folder, materialize_to_parquet, write_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = jobs.train_default_toxicity_model(load(spark, sf_dir, "documents"), sf_dir)
    return docs.where(model.judge(F.col("text"))["score"] < jobs.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id (nulls last)."""
    wrapped = wrap_with_unique_ids(docs)
    return _exclude_documents(
        wrapped,
        deduplicate_corpus(wrapped.select("doc_id", "row.text")).where(~F.col("kept")),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each connected component of SimHash near-duplicates."""
    wrapped = wrap_with_unique_ids(docs)
    components = find_near_duplicates(
        wrapped.select("doc_id", "row.text"), jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE
    )
    return _exclude_documents(
        wrapped, components.where(F.col("doc_id") != F.col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, returning each row zero, one or two times. Null counts as a separate source."""
    wrapped = wrap_with_unique_ids(docs)
    mixed = jobs.mix_with_defaults(wrapped.select("doc_id", "row.source", "row.text"))
    with_copy_counts = wrapped.join(
        broadcast_if_small(
            materialize_to_parquet(mixed.select("doc_id", "copies")), 12
        ),
        "doc_id",
    )
    return with_copy_counts.select(F.inline(F.array_repeat("row", "copies")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the token id chunks with their packed sequence positions."""
    return pack_pieces(jobs.tokenize_with_defaults(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder and reloading it."""
    results_folder = Folder.for_results(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), results_folder / name)
    return docs


def _exclude_documents(wrapped: DataFrame, excluded: DataFrame) -> DataFrame:
    return wrapped.join(
        broadcast_if_small(materialize_to_parquet(excluded.select("doc_id")), 8),
        "doc_id",
        "left_anti",
    ).select("row.*")
