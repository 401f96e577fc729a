"""Parquet tables with atomic commits, requiring only Spark and a file system with atomic renames.

A table is a folder of numbered commits. Each is staged under a hidden name and then renamed, so readers never see a
partial write. Writing an existing commit number is a no-op, which makes retries idempotent when the number is
deterministic, such as a micro-batch id or a day. Nothing is ever deleted: commits older than the latest snapshot
are no longer read and may be left to a retention policy.
"""

import uuid
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugewatch.operators.joins import lookup_join
from gaugewatch.sources.folders import Folder, materialize

_COMMIT_COLUMN = "commit_no"
_SNAPSHOT_MARKER = "_SNAPSHOT"


class Table:
    """A table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)

    def read(self) -> DataFrame:
        """Return the table's current committed rows."""
        commits = self._since_snapshot() if self._snapshot() else []
        return self._scan(commits).select(*self.schema.names)

    def tail(self, after_commit: int | None) -> tuple[DataFrame, int] | None:
        """Read the active commits after ``after_commit``, or all of them if it is None.

        Returns the rows and the latest commit number, or None if there are no such commits.
        """
        start_name = max(
            self._snapshot(),
            "" if after_commit is None else _commit_name(after_commit + 1),
        )
        commits = self._commits_from(start_name)
        return (
            (
                self._scan(commits).select(*self.schema.names),
                _parse_commit_no(commits[0]),
            )
            if commits
            else None
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of existing and newly appended rows."""
        reader = self.spark.readStream.schema(self._stored_schema()).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(self.folder.create().path).select(*self.schema.names)

    def append(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Append rows as commit ``commit_no``, which defaults to the next number."""
        self._commit(df, commit_no, snapshot=False)

    def append_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a micro-batch idempotently. A retried batch is still evaluated, or streaming state would not advance."""
        if self.has_commit(batch_no):
            batch_df.count()
        else:
            self.append(batch_df, batch_no)

    def replace(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Overwrite the table by committing a snapshot that supersedes all earlier commits."""
        self._commit(df, commit_no, snapshot=True)

    def hide_superseded(self) -> None:
        """Move commits older than the latest snapshot to ``_superseded``, hiding them from readers of the folder."""
        snapshot = self._snapshot()
        Folder(self.spark, self.folder / "_superseded").create()
        for name in self.folder.find(f"{_COMMIT_COLUMN}=*"):
            if name < snapshot:
                self.folder.rename(name, f"_superseded/{name}")

    def has_commit(self, commit_no: int) -> bool:
        """Return whether the given commit has completed."""
        return self.folder.has(_commit_name(commit_no))

    def last_commit(self) -> int | None:
        """Return the highest commit number, or None if the table has no commits."""
        name = next(self.folder.find(f"{_COMMIT_COLUMN}=*"), None)
        return None if name is None else _parse_commit_no(name)

    def _commit(self, df: DataFrame, commit_no: int | None, snapshot: bool) -> None:
        if commit_no is None:
            last_commit_no = self.last_commit()
            commit_no = 0 if last_commit_no is None else last_commit_no + 1
        elif self.has_commit(commit_no):
            return
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            self.folder / staging_dir
        )
        if snapshot:
            self.folder.mark(f"{staging_dir}/{_SNAPSHOT_MARKER}")
        self.folder.rename(staging_dir, _commit_name(commit_no))

    def _snapshot(self) -> str:
        """Return the latest snapshot's name or, if there is none, an empty string, which sorts before all commits."""
        return next(
            self.folder.find(f"{_COMMIT_COLUMN}=*/{_SNAPSHOT_MARKER}"), ""
        ).partition("/")[0]

    def _commits_from(self, start_name: str) -> list[str]:
        return list(
            takewhile(
                lambda name: name >= start_name, self.folder.find(f"{_COMMIT_COLUMN}=*")
            )
        )

    def _since_snapshot(self) -> list[str]:
        """List the active commits, newest first, back to the latest snapshot or, without one, the first commit."""
        return self._commits_from(self._snapshot())

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        """Read the given commits, or the whole folder if ``commits`` is empty."""
        root = self.folder.create().path
        paths = [self.folder / name for name in commits] or [root]
        return (
            self.spark.read.schema(self._stored_schema())
            .option("basePath", root)
            .parquet(*paths)
        )

    def _stored_schema(self) -> StructType:
        """Return the storage schema: data columns followed by partition columns."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        return StructType(
            [
                *data_fields,
                StructField(_COMMIT_COLUMN, LongType()),
                *(self.schema[n] for n in self.partition_by),
            ]
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, and reads merge these deltas into the latest snapshot. After ``max_changes``
    upserts the next one compacts the table into a new snapshot, which bounds the cost of reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        commits = self._since_snapshot()
        if len(commits) <= 1:
            return self._scan(commits).select(*self.schema.names)
        *delta_commits, snapshot = commits
        updates = self._scan(delta_commits)
        if len(delta_commits) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(_COMMIT_COLUMN))
            )
            updates = updates.withColumn("_age", recency_rank).where("_age = 1")
        return self._overlay(self._scan([snapshot]), updates)

    def append(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Delegate to ``upsert``, since keys must stay unique."""
        self.upsert(df, commit_no)

    def upsert(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Update existing keys and insert new ones. ``df`` must not contain duplicate keys."""
        n_commits = len(self._since_snapshot())
        if n_commits > self.max_changes:
            self.replace(self._overlay(self.read(), materialize(df)), commit_no)
        else:
            self._commit(df, commit_no, snapshot=n_commits == 0)

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = lookup_join(
            existing, updates.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.select(*self.schema.names).union(
            updates.select(*self.schema.names)
        )


def _commit_name(commit_no: int) -> str:
    if commit_no < 0:
        raise ValueError(f"commit numbers start at 0, got {commit_no}")
    return f"{_COMMIT_COLUMN}={commit_no:012d}"


def _parse_commit_no(name: str) -> int:
    return int(name.partition("=")[2])
