"""I-Match document fingerprinting with lexicon randomisation (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms that are neither common nor rare. A text's distinct lexicon terms are sorted and hashed,
once in full and once for each of many random subsets of the lexicon. An edit leaves the signatures of unaffected
subsets unchanged. Subset sizes halve from tier to tier, so for any text length some subsets contain only a few of its
terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.draws import uniform
from gaugewatch.llm.frames import broadcast_if_small, text_or_empty
from gaugewatch.sources.folders import materialize_to_parquet

SUBSET_SIZES = 8
SUBSETS_PER_SIZE = 16
# A term's code is its subset id followed by this many hash bits, so each subset is contiguous once codes are sorted.
TERM_BITS = 24


def build_lexicon(
    documents: DataFrame,
    min_idf: float = 0.2,
    max_idf: float = 0.8,
    seed: str = "terms",
) -> DataFrame:
    """Return the hashed ``term`` and its ``code`` for terms whose inverse document frequency (IDF) is in range.

    Terms are lowercased runs of letters and digits. IDF is computed over all rows, including duplicate and empty ones,
    and normalised so that a term in every row scores 0 and a term in a single row scores 1.
    """
    n_rows = documents.count()
    doc_frequencies = (
        documents.select(_explode_terms())
        .groupBy(F.xxhash64("term").alias("term"))
        .count()
    )
    selected_terms = doc_frequencies.where(
        F.col("count").between(n_rows ** (1 - max_idf), n_rows ** (1 - min_idf))
    )

    def hash_to_bucket(salt: str, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "term"), F.lit(n_buckets))

    size_tier = F.least(
        F.floor(-F.log2(uniform(seed, "term"))), F.lit(SUBSET_SIZES - 1)
    )
    subset_id = size_tier * SUBSETS_PER_SIZE + hash_to_bucket(
        "subset", SUBSETS_PER_SIZE
    )
    code = F.shiftleft(subset_id, TERM_BITS) + hash_to_bucket("name", 1 << TERM_BITS)
    return materialize_to_parquet(
        selected_terms.where(F.col("term") != F.xxhash64(F.lit(""))).select(
            "term", code.cast("int").alias("code")
        )
    )


def compute_fingerprints(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, a string of space-separated hexadecimal signatures.

    The first signature covers all of the text's lexicon terms and can be used to group near-duplicates. It is followed
    by one signature per subset with a term in the text. A text without lexicon terms falls back to its text hash, so
    it matches only identical texts. Null text is treated as empty. Every input row produces one output row, including
    duplicate rows and those with null or duplicate ids. Other columns are ignored. Empty input yields empty output.
    """
    row_key = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row"
    )
    terms = (
        documents.select(row_key, "text")
        .select("row.*", _explode_terms())
        .withColumn("term", F.xxhash64("term"))
    )
    matched_terms = terms.join(broadcast_if_small(lexicon, 12), "term")
    sorted_codes = F.sort_array(F.array_distinct(F.collect_list("code")))
    codes = matched_terms.groupBy("doc_id", "text_hash").agg(
        sorted_codes.alias("codes")
    )
    fingerprints = codes.select(
        F.struct("doc_id", "text_hash").alias("row"),
        "codes",
        _subset_bounds().alias("bounds"),
    )
    fingerprints = fingerprints.select("row", _signatures().alias("fingerprint"))
    joined = documents.select(row_key).join(fingerprints, "row", "left")
    return joined.select(
        "row.doc_id",
        F.coalesce("fingerprint", F.hex("row.text_hash")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient of two fingerprints' signature sets, from 0 to 1."""
    left = F.split(left, " ")
    right = F.split(right, " ")
    n_shared = F.size(F.array_intersect(left, right))
    return 2 * n_shared / (n_shared + F.size(F.array_union(left, right)))


def _explode_terms() -> Column:
    return F.explode(
        F.array_distinct(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"))
    ).alias("term")


def _subset_bounds() -> Column:
    """Return the start index of each subset in ``codes``, followed by the end index of the last subset."""

    def subset_at(index: Column) -> Column:
        return F.shiftright(F.get("codes", index), TERM_BITS)

    indices = F.sequence(F.lit(0), F.size("codes"))
    return F.filter(
        indices, lambda index: ~subset_at(index).eqNullSafe(subset_at(index - 1))
    )


def _signatures() -> Column:
    n_subsets = F.size("bounds") - 1
    subset_signatures = F.zip_with(
        F.slice("bounds", 1, n_subsets),
        F.slice("bounds", 2, n_subsets),
        lambda start, end: F.hex(
            F.shiftrightunsigned(
                F.xxhash64(F.slice("codes", start + 1, end - start)), 32
            )
        ),
    )
    return F.concat_ws(" ", F.hex(F.xxhash64("codes")), subset_signatures)
