"""Parse alerts from any producer on the outlier topic and reconcile them against a replay of the source topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions import wire
from gaugewatch.functions.evaluation import prevent_inlining
from gaugewatch.operators import messages
from gaugewatch.operators.scoring import DEFAULT_RULE, Rule, score
from gaugewatch.sources.folders import Folder, materialize_to_parquet
from gaugewatch.sources.tables import Table

# Composite key identifying an alert's reading. All columns are nullable and compared with null-safe equality.
READING_KEYS = ("reading_id", "producer_id", "measured_at")


def inspect_alerts(alerts: DataFrame) -> DataFrame:
    """Parse each alert's reading and ``score``, and add a rejection ``reason`` that is null for valid alerts.

    The reason is the first failed check, in order: ``no_payload``, ``not_object``, ``bad_score``, ``bad_original``.
    The message key and any other fields are ignored.
    """
    payload = F.col("payload")
    fields = F.col("_fields")
    original = F.col("_original")
    parsed = alerts.withColumn(
        "_fields", prevent_inlining(wire.parse_json_fields(payload))
    )
    parsed = parsed.withColumn(
        "_original", prevent_inlining(wire.parse_alert_reading(payload))
    )
    parsed = parsed.withColumn(
        "score", prevent_inlining(wire.parse_alert_score(payload, fields))
    )
    reason = (
        F.when(payload.isNull(), "no_payload")
        .when(fields.isNull(), "not_object")
        .when(F.isnull("score"), "bad_score")
        .when(
            original.isNull()
            | wire.has_unknown_field(original)
            | wire.has_invalid_field(original),
            "bad_original",
        )
    )
    validated = parsed.withColumns(
        wire.reading_columns(original) | {"reason": reason}
    ).drop("_fields", "_original")
    return validated.withColumns(
        {name: F.lower(name) for name in ("reading_id", "producer_id")}
    )


class AlertAudit:
    """Reconciles delivered alerts with those expected from a replay. Each run overwrites the output tables.

    Attributes:
        findings: the readings whose alerts were ``lost``, ``repeated`` or ``unexpected``.
        totals: a single row of alert counts by category.
        set_aside: the quarantine table for malformed messages and alerts.
    """

    FINDINGS = (
        "reading_id string, producer_id string, measured_at timestamp, expected bigint, delivered bigint, "
        "finding string, replay_score double"
    )
    TOTALS = "expected bigint, delivered bigint, lost bigint, repeated bigint, unexpected bigint, unreadable bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.findings = Table(spark, f"{folder}/findings", self.FINDINGS)
        self.totals = Table(spark, f"{folder}/totals", self.TOTALS)
        self.set_aside = messages.quarantine_table(spark, f"{folder}/set_aside")

    def run(
        self, source: DataFrame, alerts: DataFrame, rule: Rule = DEFAULT_RULE
    ) -> dict[str, int]:
        """Audit an outlier topic against its source topic and return the totals."""
        with Folder.for_block(source.sparkSession, "audit") as temp_dir:
            readings = materialize_to_parquet(
                messages.drop_redundant_payloads(messages.validate_messages(source)),
                temp_dir,
            )
            alerts = materialize_to_parquet(inspect_alerts(alerts), temp_dir)
            counts = materialize_to_parquet(
                _count_expected_and_delivered(readings, alerts, rule), temp_dir
            )

            expected = F.col("expected")
            delivered = F.col("delivered")
            finding = (
                F.when(delivered < expected, "lost")
                .when(expected == 0, "unexpected")
                .otherwise("repeated")
            )
            metrics = {"expected": expected, "delivered": delivered}
            for category in ("lost", "repeated", "unexpected"):
                metrics[category] = F.when(
                    finding == category, F.abs(delivered - expected)
                )
            totals = counts.agg(
                *(
                    F.zeroifnull(F.sum(metric)).alias(name)
                    for name, metric in metrics.items()
                )
            )

            self.findings.replace(
                counts.where(expected != delivered).withColumn("finding", finding)
            )
            self.set_aside.replace(
                messages.rejected_messages(readings).union(
                    messages.rejected_messages(alerts)
                )
            )
            n_unreadable = F.lit(messages.rejected_messages(alerts).count()).cast(
                "bigint"
            )
            self.totals.replace(totals.withColumn("unreadable", n_unreadable))
        return self.totals.read().first().asDict()


def _count_expected_and_delivered(
    readings: DataFrame, alerts: DataFrame, rule: Rule
) -> DataFrame:
    scored = score(
        messages.valid_readings(readings),
        messages.MESSAGE_SERIES_KEYS,
        messages.LOG_ORDER,
        "reading_value",
        rule,
    )
    expected_alerts = scored.where("is_outlier").select(*READING_KEYS, "score")
    all_alerts = expected_alerts.unionByName(
        messages.valid_readings(alerts).select(*READING_KEYS), allowMissingColumns=True
    )
    return all_alerts.groupBy(*READING_KEYS).agg(
        F.count("score").alias("expected"),
        F.count_if(F.isnull("score")).alias("delivered"),
        F.max("score").alias("replay_score"),
    )
