"""Build daily load profiles, and use them to cluster devices and predict the kind of building."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.functions.numbers import is_finite
from gaugewatch.functions.times import slot_of_day
from gaugewatch.learning.clusters import assign_clusters
from gaugewatch.operators.neighbours import DAY_PART, PARTS_PER_DAY
from gaugewatch.operators.ranks import medians
from gaugewatch.operators.readings import filter_power_use
from gaugewatch.sources.folders import materialize


def build_load_profiles(readings: DataFrame) -> DataFrame:
    """Return each device's standardised median power use for every four-hour slot of the day.

    Only devices with readings in every slot are included. Standardising removes the device's gain. ``profile`` is null
    if all medians are equal.
    """
    bucketed = filter_power_use(readings).withColumn(
        "part", slot_of_day("measured_at", DAY_PART)
    )
    slot_medians = F.sort_array(F.collect_list(F.struct("part", "median")))["median"]
    devices = (
        medians(bucketed, ["producer_id", "part"], "reading_value", "arrival_no")
        .groupBy("producer_id")
        .agg(
            slot_medians.alias("levels"),
            moments.aggregate_moments("median").alias("all"),
        )
        .where(F.size("levels") == PARTS_PER_DAY)
    )
    stats = F.col("all")
    stddev = moments.stddev(F.col("all"))
    profile = F.transform("levels", lambda median: (median - stats["mean"]) / stddev)
    return devices.select(
        "producer_id",
        F.when(is_finite(stddev) & (stddev > 0), profile).alias("profile"),
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster devices by load profile, skipping null profiles."""
    clustered = assign_clusters(
        profiles.where(F.isnotnull("profile")), "profile", PARTS_PER_DAY, n_clusters
    )
    return clustered.select("producer_id", "profile", "cluster_no", "distance")


def predict_kinds(
    profiles: DataFrame, devices: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``known_kind`` and ``predicted_kind`` per profiled device, training on labelled devices not held out."""
    zero_profile = F.array_repeat(F.lit(0.0), PARTS_PER_DAY)
    kinds = devices.select("producer_id", F.col("device_kind").alias("known_kind"))
    df = materialize(profiles.join(kinds, "producer_id", "left"))
    df = df.withColumn("features", array_to_vector(F.coalesce("profile", zero_profile)))
    train_df = df.where(F.isnotnull("known_kind") & ~held_out)

    indexer = StringIndexer(inputCol="known_kind", outputCol="label").fit(train_df)
    if len(indexer.labels) > 1:
        model = LogisticRegression(maxIter=20, regParam=1e-3, tol=1e-4).fit(
            indexer.transform(train_df)
        )
        df = model.transform(df)
    else:
        df = df.withColumn("prediction", F.lit(0))
    predicted_kind = F.get(
        F.lit(indexer.labels).cast("array<string>"), F.col("prediction").cast("int")
    )
    return df.select(
        "producer_id", "known_kind", predicted_kind.alias("predicted_kind")
    )


def kind_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of devices with a known kind and the prediction accuracy on them."""
    correct = F.col("known_kind").eqNullSafe(F.col("predicted_kind")).cast("double")
    labelled = predictions.where(F.isnotnull("known_kind"))
    return (
        labelled.agg(F.count("*").alias("devices"), F.avg(correct).alias("accuracy"))
        .first()
        .asDict()
    )
