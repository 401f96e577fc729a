"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions.draws import uniform
from gaugewatch.llm.frames import with_row_number, text_or_empty
from gaugewatch.operators.joins import lookup_join
from gaugewatch.sources.folders import materialize_to_parquet

Weighting = Callable[[DataFrame], DataFrame]

MIN_QUALITY, MAX_QUALITY = 1e-3, 1e3

# Java regexes recognise only ASCII whitespace by default.
_WORD_PATTERN = r"\S+"
# Matches words containing a symbol that is rare in prose, or repeated punctuation.
_NOISY_WORD_PATTERN = r"(?:[#$%&*+<=>@^_{|}~]|!!|\?\?)\S*"


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words (0 for null text) and ``quality``, the non-noisy word ratio."""
    word_counts = documents.select(
        "doc_id",
        "source",
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        F.regexp_count(text_or_empty(), F.lit(_NOISY_WORD_PATTERN)).alias("noisy"),
    )
    return word_counts.withColumn("quality", 1 - F.try_divide("noisy", "size")).drop(
        "noisy"
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a ``mix_sources`` weighting that assigns weights round-robin by source (code point order, nulls last)."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("number") % len(weights)).cast("int"),
        )
        return (
            with_row_number(sources, F.asc_nulls_last("source"))
            .withColumn("weight", weight)
            .drop("number")
        )

    return assign_weights


def mix_sources(
    doc_stats: DataFrame,
    weight_fn: Weighting,
    share: float = 1.0,
    max_epochs: int = 2,
    seed: str = "mix",
) -> DataFrame:
    """Compute how many copies of each row (``doc_id``, ``source``, ``size``, ``quality``) to include in the mix.

    ``weight_fn`` adds a ``weight`` column to a table with one row per ``source``. A budget of ``share`` times the
    corpus size is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size, and the
    excess is redistributed to the others. A source first contributes as many full epochs as fit its ``target``. The
    remainder is filled to within half a document of the target by quality-weighted sampling of whole documents.
    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (``size`` times ``copies``), ``source`` and
    ``copies``. The same seed produces the same mix on any cluster.

    Null sources form their own group, and a null size or weight is treated as 0. Quality is clamped to [0.001, 1000],
    with null or NaN mapped to the minimum. Duplicate rows and null ids are counted individually, and ties are broken
    by ascending document size. Other columns are ignored. Empty input yields empty output.
    """
    quality = F.least(
        F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(MIN_QUALITY)),
        F.lit(MAX_QUALITY),
    )
    size = F.coalesce("size", F.lit(0)).cast("long")
    cleaned = materialize_to_parquet(
        doc_stats.select(
            "doc_id", "source", size.alias("size"), quality.alias("quality")
        )
    )
    source_stats = cleaned.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("n_rows"),
        F.avg("quality").alias("mean_quality"),
    )
    budgets = _with_targets(
        materialize_to_parquet(weight_fn(source_stats)), share, max_epochs
    )
    exponential = -F.log(uniform(seed, "doc_id"))
    keyed = lookup_join(cleaned, budgets, ["source"]).withColumn(
        "key", exponential / F.col("quality")
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("size_before") + F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    allocated = _with_preceding_size(keyed).withColumn(
        "copies", (full_epochs + is_sampled.cast("int")).cast("int")
    )
    output_size = (F.col("copies") * F.col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", output_size, "source", "copies"
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _with_preceding_size(keyed: DataFrame) -> DataFrame:
    """Add ``size_before``, the cumulative size of the preceding rows in the same source, ordered by sampling key.

    A source of ``n`` rows is split into about ``sqrt(n)`` key-range buckets, so no task sorts an entire source.
    """
    quantile = -F.expm1(-F.col("key") * F.col("mean_quality"))
    bucketed = keyed.withColumn("range", F.floor(quantile * F.sqrt("n_rows")))

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    totals = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    offsets = totals.select(
        "source",
        "range",
        sum_preceding(Window.partitionBy("source").orderBy("range")).alias("offset"),
    )
    local_offset = sum_preceding(
        Window.partitionBy("source", "range").orderBy("key", "size", "doc_id")
    )
    return lookup_join(bucketed, offsets, ["source", "range"]).withColumn(
        "size_before", F.col("offset") + local_offset
    )
