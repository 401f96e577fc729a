"""Find groups of devices that repeatedly report outliers in the same minutes.

Two devices are linked by an edge if they share at least two outlier minutes and at least a fifth of each device's
outlier minutes. A self-join on minute would be quadratic, and slowest in the fleet-wide incidents that matter most.
This set similarity join avoids that with the following exact optimisations:

1. Deduplication. Devices with identical minute sets are searched once.
2. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A device that requires a large overlap can skip its most
   frequent minutes and still find every match through the rest.
3. Signatures. Devices become candidates only if they share three minutes, or two if that is enough for an edge.
   Minutes are hashed into few enough buckets (``class``) that three shared minutes must fall into the same one, and a
   device emits only the triples within a bucket. This keeps its signature count linear. Bucket counts are powers of
   two, so a matching device with fewer minutes emits the same triple.
4. Hubs. Within a signature, each device is first compared with one hub of similar set size, which already connects
   devices with a common cause into one component. Later iterations sample increasingly many hubs from outside each
   signature's largest component, merging components in between. A signature is resolved once its devices form a
   single component.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.draws import uniform
from gaugewatch.functions.times import MINUTE, period_index
from gaugewatch.operators.components import connected_components
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.scoring import finite_outliers
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import materialize

MIN_SHARED_MINUTES = 2
MINUTES_PER_SHARED = 5

_HUB_GROWTH = 16


def find_co_outlier_groups(scored_df: DataFrame) -> DataFrame:
    """Return ``bad_minutes``, group ID (smallest member ID) and group size for each device with a finite outlier."""
    minute = period_index("arrived_at", MINUTE).alias("minute")
    devices = _collect_minute_sets(
        materialize(finite_outliers(scored_df).select("producer_id", minute).distinct())
    )
    eligible_df = devices.where(F.col("bad_minutes") >= MIN_SHARED_MINUTES)
    deduped_df = materialize(
        eligible_df.groupBy("minutes", "bad_minutes").agg(
            F.min("producer_id").alias("producer_id")
        )
    )
    duplicate_edges_df = lookup_join(
        eligible_df,
        deduped_df.select("minutes", F.col("producer_id").alias("b")),
        ["minutes"],
        "inner",
    )
    duplicate_edges_df = duplicate_edges_df.select(
        F.col("producer_id").alias("a"), "b"
    ).where(F.col("a") != F.col("b"))

    members_df = _with_component(
        devices.drop("minutes"),
        duplicate_edges_df.union(_find_spanning_edges(deduped_df)),
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("producer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members_df, groups_df, ["component"]).select(
        "producer_id", "bad_minutes", "group_id", "group_size"
    )


def _collect_minute_sets(outlier_minutes_df: DataFrame) -> DataFrame:
    """Collect each device's ``minutes``, least frequent first. The array size is bounded by the data's time span."""
    frequencies_df = lookup_join(
        outlier_minutes_df, outlier_minutes_df.groupBy("minute").count(), ["minute"]
    )
    minutes = F.sort_array(F.collect_list(F.struct("count", "minute")))["minute"]
    return materialize(
        frequencies_df.groupBy("producer_id").agg(
            F.count("*").alias("bad_minutes"), minutes.alias("minutes")
        )
    )


def _find_spanning_edges(devices: DataFrame) -> DataFrame:
    """Return a subset of edges (``a``, ``b``) with the same connected components as the full graph."""
    signatures_df = _build_signatures(devices)
    shared_signatures_df = (
        signatures_df.groupBy("signature").count().where("count > 1").drop("count")
    )
    signatures_df = materialize(
        lookup_join(signatures_df, shared_signatures_df, ["signature"], "left_semi")
    )
    edges_df = materialize(_verify_pairs(_pairs_with_peer_hubs(signatures_df), devices))
    for iteration in itertools.count(1):
        unresolved_df = materialize(
            _with_hubs(_with_component(signatures_df, edges_df), _HUB_GROWTH**iteration)
        )
        if unresolved_df.isEmpty():
            return edges_df
        hubs_df = unresolved_df.where("is_hub").select(
            "signature",
            _member_struct().alias("other"),
            F.col("component").alias("own"),
        )
        pairs_df = unresolved_df.join(hubs_df, "signature").where(
            F.col("component") != F.col("own")
        )
        edges_df = materialize(
            edges_df.union(
                _verify_pairs(
                    pairs_df.select(_member_struct().alias("one"), "other"), devices
                )
            )
        )
        signatures_df = unresolved_df.where(~F.col("is_hub")).select(
            *signatures_df.columns
        )


def _build_signatures(devices: DataFrame) -> DataFrame:
    """Hash each device's minute pairs and triples into signatures; ``beyond`` counts the minutes listed after each."""
    device_cols = ("producer_id", "bad_minutes")
    min_overlap = _required_overlap(F.col("bad_minutes"))
    prefix = F.slice(
        "minutes",
        1,
        (F.col("bad_minutes") - _skipped_minute_count(min_overlap)).cast("int"),
    )
    prefix_df = devices.select(
        *device_cols, F.posexplode(prefix).alias("index", "minute")
    )
    prefix_df = prefix_df.withColumn(
        "class", F.pmod(F.hash("minute"), _class_count(min_overlap))
    )
    # The next steps are expensive per input byte, so set the partition count explicitly to keep full parallelism.
    buckets = prefix_df.repartition(
        shuffle_tasks(devices.sparkSession), *device_cols, "class"
    ).groupBy(*device_cols, "class")
    buckets = buckets.agg(
        F.sort_array(F.collect_list(F.struct("index", "minute"))).alias("own")
    )

    def explode_preceding(position_col: str) -> Column:
        return F.posexplode(F.slice("own.minute", 1, F.col(position_col)))

    pairs_df = buckets.select("*", F.posexplode("own").alias("third_at", "third"))
    pairs_df = pairs_df.select(
        "*", explode_preceding("third_at").alias("second_at", "second")
    )
    triples_df = pairs_df.select(
        "*", explode_preceding("second_at").alias("first_at", "first")
    )
    suffix_length = (F.col("bad_minutes") - F.col("third.index") - 1).alias("beyond")

    def select_signatures(df: DataFrame, *minute_cols: str) -> DataFrame:
        return df.select(
            *device_cols,
            suffix_length,
            F.xxhash64(*minute_cols, "third.minute").alias("signature"),
        )

    return select_signatures(triples_df, "first", "second").union(
        select_signatures(pairs_df.where(min_overlap == MIN_SHARED_MINUTES), "second")
    )


def _pairs_with_peer_hubs(signatures_df: DataFrame) -> DataFrame:
    keyed_df = signatures_df.withColumn(
        "needed", _required_overlap(F.col("bad_minutes"))
    )
    join_keys = ("signature", "needed")
    hubs_df = keyed_df.groupBy(*join_keys).agg(F.min(_member_struct()).alias("other"))
    return lookup_join(keyed_df, hubs_df, join_keys, "inner").select(
        _member_struct().alias("one"), "other"
    )


def _with_hubs(signatures_df: DataFrame, n_hubs: int) -> DataFrame:
    """Keep signatures spanning multiple components; flag about ``n_hubs`` devices outside the largest as ``is_hub``."""
    component_sizes = (
        signatures_df.groupBy("signature", "component").count().groupBy("signature")
    )
    component_sizes = component_sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    is_sampled = (
        uniform(f"hubs/{n_hubs}", "signature", "producer_id") * F.col("outsiders")
        < n_hubs
    )
    unresolved_df = lookup_join(
        signatures_df, component_sizes.where("outsiders > 0"), ["signature"], "inner"
    )
    return unresolved_df.withColumn(
        "is_hub", is_sampled & (F.col("component") != F.col("largest"))
    ).drop("largest", "outsiders")


def _filter_candidate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Prune candidate pairs by set size and signature position, then deduplicate them."""
    smaller = F.least("one", "other")
    larger = F.greatest("one", "other")
    min_overlap = _required_overlap(larger["bad_minutes"])
    # Linked devices share a signature within their first 2 * buckets + 1 shared minutes; the rest must follow in both.
    has_enough_remaining = (
        F.least(smaller["beyond"], larger["beyond"])
        >= min_overlap - 2 * _class_count(min_overlap) - 1
    )
    candidates_df = pairs_df.where(
        (smaller != larger)
        & (smaller["bad_minutes"] >= min_overlap)
        & has_enough_remaining
    )
    id_cols = smaller["producer_id"].alias("a"), larger["producer_id"].alias("b")
    return candidates_df.select(*id_cols, min_overlap.alias("needed")).distinct()


def _verify_pairs(pairs_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the device pairs that meet the required overlap, as columns ``a`` and ``b``."""
    pairs_df = _filter_candidate_pairs(pairs_df)
    for endpoint in ("a", "b"):
        minutes_df = devices.select(
            F.col("producer_id").alias(endpoint),
            F.col("minutes").alias(f"of_{endpoint}"),
        )
        pairs_df = lookup_join(pairs_df, minutes_df, [endpoint])
    return pairs_df.where(
        F.size(F.array_intersect("of_a", "of_b")) >= F.col("needed")
    ).select("a", "b")


def _with_component(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "producer_id"
    )
    labelled_df = lookup_join(df, components_df, ["producer_id"])
    return materialize(
        labelled_df.withColumn("component", F.coalesce("component", "producer_id"))
    )


def _member_struct() -> Column:
    return F.struct("bad_minutes", "producer_id", "beyond")


def _required_overlap(minute_count: Column) -> Column:
    return F.greatest(
        F.ceil(minute_count / MINUTES_PER_SHARED), F.lit(MIN_SHARED_MINUTES)
    )


def _skipped_minute_count(min_overlap: Column) -> Column:
    """Return how many frequent minutes the prefix filter skips: half the required overlap beyond a signature's three."""
    return F.greatest(F.floor((min_overlap - 3) / 2), F.lit(0))


def _class_count(min_overlap: Column) -> Column:
    """Return the largest power-of-two bucket count that guarantees three shared prefix minutes in one bucket."""
    max_buckets = F.greatest(
        F.floor((min_overlap - _skipped_minute_count(min_overlap) - 1) / 2), F.lit(1)
    )
    return F.pow(2, F.length(F.bin(max_buckets)) - 1).cast("int")
