"""Spark session setup and the default configuration that these jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Let Spark clean up checkpoints that no DataFrame references any more. Long-running streams depend on this.
STARTUP_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
# The following defaults apply only when not already set by spark-submit or spark-defaults.conf.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# RocksDB keeps streaming state off-heap, and changelog checkpointing uploads only each batch's state changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("gaugewatch").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in (RECOMMENDED_SETTINGS | listing_settings(spark)).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. Streaming queries started inside it keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the user-configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    )


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit parallel file listing to a few tasks per core instead of one task per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * shuffle_tasks(spark)
        )
    }
