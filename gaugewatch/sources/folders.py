"""Utilities for folders on any Spark-supported file system, including the jobs' shared working folder."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.session import is_local, temporary_settings

logger = logging.getLogger(__name__)


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API. Supports metadata operations only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or mounted file system rather than HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def root_uri(self) -> str:
        """The root URI of the folder's file system."""
        return self._fs.getUri().toString()

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._fs.makeQualified(self._at()).toUri().toString()

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._at())
        return self

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._fs.exists(self._at(name))

    def find(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths that match a glob pattern, in descending order."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._at(pattern)) or []
        for index in reversed(range(len(matches))):
            yield "/".join(matches[index].getPath().toString().split("/")[-depth:])

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``OSError`` if the destination exists or the rename fails."""
        if self.has(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def _at(self, name: str = ""):
        return self._hadoop_path(self / name)

    @classmethod
    def for_results(cls, spark: SparkSession, purpose: str) -> "Folder":
        """Create a job output folder under the shared root. It persists after the session ends."""
        folder = cls._new(spark, purpose)
        logger.info("results go to %s", folder.path)
        return folder

    @classmethod
    def for_scratch(cls, spark: SparkSession, purpose: str) -> "Folder":
        """Create a temporary folder under the shared root. It is deleted when the application exits."""
        folder = cls._new(spark, purpose)
        folder._fs.deleteOnExit(folder._at())
        return folder

    @classmethod
    @contextmanager
    def for_block(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Create a temporary folder under the shared root. It is deleted when the ``with`` block exits."""
        folder = cls._new(spark, purpose)
        try:
            yield folder
        finally:
            folder._fs.delete(folder._at(), True)

    @classmethod
    def _new(cls, spark: SparkSession, purpose: str) -> "Folder":
        return cls(
            spark, f"{shared_root(spark)}/gaugewatch-{purpose}-{uuid.uuid4().hex}"
        ).create()


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors, configured by ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugewatch-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Shuffle files from the write are cleaned up."""
    spark = df.sparkSession
    with temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_to_parquet(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet to a scratch folder so later reads can prune columns."""
    folder = folder or Folder.for_scratch(df.sparkSession, "table")
    return write_and_reload(df, folder / uuid.uuid4().hex)
