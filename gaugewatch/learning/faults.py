"""Classify readings as sensor faults or real values, using technician reviews as labels."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.learning.context import NEIGHBOURS, with_features
from gaugewatch.operators.readings import (
    ARRIVAL_ORDER,
    SERIES_KEYS,
    filter_with_device,
    fault_labels,
)
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import Folder, materialize
from gaugewatch.streaming.memory import with_keyed_state
from gaugewatch.streaming.recurrences import RecentValues

_RECENT_VALUES = RecentValues("reading_value", NEIGHBOURS)


@dataclass(frozen=True)
class FaultModel:
    """Random forest classifier over neighbouring readings. Predicts no faults if there was no labelled data."""

    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls, context: DataFrame, reviews: DataFrame, seed: int = 0
    ) -> "FaultModel":
        """Train on the rows of ``context.with_neighbours`` that have a review label."""
        labelled = with_features(context.join(fault_labels(reviews), "arrival_no"))
        train_df = labelled.select(
            "arrival_no", "features", F.col("is_fault").cast("double").alias("label")
        )
        # Bootstrap sampling depends on row position, so make the order independent of the input partitioning.
        n_partitions = shuffle_tasks(context.sparkSession)
        train_df = materialize(
            train_df.repartition(n_partitions, "arrival_no").sortWithinPartitions(
                "arrival_no"
            )
        )
        if train_df.isEmpty():
            return cls(None)
        classifier = RandomForestClassifier(
            numTrees=30, maxDepth=6, minInstancesPerNode=3, seed=seed
        )
        # Copying the model drops the training summary, which would otherwise be serialised with every task.
        return cls(
            classifier.fit(
                train_df.withColumn("features", array_to_vector("features"))
            ).copy()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FaultModel":
        """Load a saved model."""
        folder = Folder(spark, path)
        return cls(
            None
            if folder.has("untrained")
            else RandomForestClassificationModel.load(folder / "forest")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        if self.forest is None:
            Folder(spark, path).mark("untrained")
        else:
            self.forest.save(f"{path}/forest")

    def classify(self, context: DataFrame) -> DataFrame:
        """Add ``fault_probability`` and ``predicted_fault`` to a batch or streaming DataFrame.

        The input must have the same neighbour columns as the training data.
        """
        if self.forest is None:
            scored = context.withColumn("fault_probability", F.lit(0.0))
        else:
            preds = self.forest.transform(
                with_features(context).withColumn(
                    "features", array_to_vector("features")
                )
            )
            scored = preds.withColumn(
                "fault_probability",
                F.zeroifnull(F.get(vector_to_array("probability"), 1)),
            )
            scored = scored.drop(
                "features", "rawPrediction", "probability", "prediction"
            )
        return scored.withColumn(
            "predicted_fault", F.col("fault_probability") >= 0.5
        ).drop("earlier", "later")


def evaluate_predictions(
    predictions: DataFrame, reviews: DataFrame
) -> dict[str, float | None]:
    """Return class counts, accuracy and ROC AUC against review labels. AUC is None unless both classes are present."""
    label = F.col("is_fault").cast("double").alias("label")
    labelled = materialize(
        predictions.join(fault_labels(reviews), "arrival_no").select("*", label)
    )
    correct = (F.col("is_fault") == F.col("predicted_fault")).cast("double")
    n_pos, n_neg, acc = labelled.agg(
        F.count_if("is_fault"), F.count_if(~F.col("is_fault")), F.avg(correct)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fault_probability")
    auc = evaluator.evaluate(labelled) if n_pos and n_neg else None
    return {"faulty": n_pos, "sound": n_neg, "accuracy": acc, "area_under_roc": auc}


def get_recent_values(context: DataFrame) -> DataFrame:
    """Return the latest values of each series, for use as the initial state of ``with_streamed_neighbours``."""
    latest = F.max_by(F.array_prepend("earlier", F.col("reading_value")), "arrival_no")
    defaults = enumerate(_RECENT_VALUES.blank().items())
    fields = [
        F.coalesce(F.get("latest", index), F.lit(default)).alias(name)
        for index, (name, default) in defaults
    ]
    return (
        context.groupBy(*SERIES_KEYS)
        .agg(latest.alias("latest"))
        .select(*SERIES_KEYS, *fields)
    )


def with_streamed_neighbours(
    readings: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Streaming version of ``context.with_neighbours``. Only the ``earlier`` neighbours are available."""
    df = with_keyed_state(
        filter_with_device(readings),
        SERIES_KEYS,
        ARRIVAL_ORDER,
        [_RECENT_VALUES],
        initial=initial,
    )
    return df.withColumn("earlier", F.array("memory.*")).drop("memory")
