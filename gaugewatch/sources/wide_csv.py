"""Read folders of wide CSV files in which each file has its own header.

Spark's CSV reader applies one schema to all files by position. This module reads generic string columns instead, then
joins each row to the column names in its file's header. Large files are split across tasks as usual, and small files
are coalesced, hundreds per task. To extract the headers, tasks open each file and read only up to its first line.
"""

import io
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyarrow import ArrowException, RecordBatch, fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.operators.blocks import estimated_bytes
from gaugewatch.operators.folds import Farthest
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.series import Series
from gaugewatch.session import (
    cores,
    listing_settings,
    shuffle_tasks,
    temporary_settings,
)
from gaugewatch.sources.folders import Folder, materialize

TIME_COLUMN = "time"
FILE_ORDER = ("file", "split_start", "row_no")
ALL_SUBFOLDERS = {"recursiveFileLookup": "true"}
MAX_BROADCAST_HEADER_BYTES = 256 << 20
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_BYTES_PER_NAME = 16
_FILES_PER_TASK = 512
_BYTES_PER_TASK = 16 << 20
# Spark creates one parser per file, and its default buffer takes 2 MB.
_BUFFER_SIZE = 1 << 16
# Spark's CSV reader skips lines that contain no visible character.
_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"
_CSV_OPTIONS = {"quote": '"', "escape": '"'}
# Matches one cell and its trailing comma. The cell is either quoted, with inner quotes doubled, or unquoted.
_HEADER_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_GLOB_CHARACTER = re.compile(r"[\\\[\]{}*?]")


@dataclass(frozen=True)
class WideCsv:
    """The headers and data rows of a set of CSV files.

    Attributes:
        headers: one row per file, with its path as ``file`` and its column ``names``.
        rows: one row per data row, with the ``FILE_ORDER`` columns, its file's ``names``, and its string ``cells``.
            Empty and missing cells are null.
    """

    headers: DataFrame
    rows: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, multi_line: bool = False
    ) -> "WideCsv":
        """Read a file or folder. ``multi_line`` lets quoted cells span lines, but makes files unsplittable."""
        with temporary_settings(spark, listing_settings(spark)):
            files = file_names(
                spark.read.format("binaryFile").options(**ALL_SUBFOLDERS).load(path)
            )
            return cls._with_rows(_read_headers(files, [path]), [path], multi_line)

    @classmethod
    def of_batch(cls, files: DataFrame) -> "WideCsv | None":
        """Read the files listed in a micro-batch of ``file_names``. Return None if the batch is empty."""
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(row.file))
            for row in files.collect()
        ]
        return cls._with_rows(_read_headers(files, paths), paths) if paths else None

    @classmethod
    def _with_rows(
        cls, headers: DataFrame, paths: Sequence[str], multi_line: bool = False
    ) -> "WideCsv":
        row_bytes = F.octet_length(
            F.concat_ws(",", "file", "names")
        ) + _BYTES_PER_NAME * F.size("names")
        header_stats = headers.agg(
            F.count("*"), F.max(F.size("names")), F.zeroifnull(F.sum(row_bytes))
        )
        n_files, max_columns, total_bytes = header_stats.first()
        header_lookup = (
            F.broadcast(headers)
            if total_bytes <= MAX_BROADCAST_HEADER_BYTES
            else headers
        )
        cell_columns = [f"_c{index}" for index in range(max_columns or 1)]
        reader = headers.sparkSession.read.schema(
            ", ".join(f"{column} string" for column in cell_columns)
        )
        reader = reader.options(
            header=True, multiLine=multi_line, inputBufferSize=_BUFFER_SIZE
        )
        rows = reader.options(**_CSV_OPTIONS, **ALL_SUBFOLDERS).csv(list(paths))
        # Spark adds a 4 MB open cost per file, so without coalescing it would launch a task for every few small files.
        n_tasks = (
            2 * cores(headers.sparkSession)
            + n_files // _FILES_PER_TASK
            + estimated_bytes(rows) // _BYTES_PER_TASK
        )
        rows = rows.withColumns(
            {
                "file": F.col("_metadata.file_path"),
                "split_start": F.col("_metadata.file_block_start"),
                "row_no": F.monotonically_increasing_id(),
                "cells": F.array(*cell_columns),
            }
        )
        return cls(
            headers,
            lookup_join(
                rows.drop(*cell_columns).coalesce(n_tasks),
                header_lookup,
                ["file"],
                "inner",
            ),
        )

    def cells(
        self, *id_columns: Column | str, channels: Sequence[str] | None = None
    ) -> DataFrame:
        """Unpivot to one row per cell, with ``id_columns``, ``channel`` and ``cell``, optionally only for ``channels``."""

        def build_pair(name: str) -> Column:
            return F.struct(
                F.when(F.array_contains("names", name), name).alias("channel"),
                cell(name).alias("cell"),
            )

        all_pairs = F.arrays_zip(
            F.col("names").alias("channel"), F.col("cells").alias("cell")
        )
        pairs = all_pairs if channels is None else F.array(*map(build_pair, channels))
        wide = self.rows.select(*id_columns, pairs.alias("_pairs"))
        return (
            wide.select("*", F.inline("_pairs"))
            .drop("_pairs")
            .where(F.isnotnull("channel"))
        )


def cell(name: str) -> Column:
    """Look up a cell in ``WideCsv.rows`` by header name. The result is null if the row's file has no such column."""
    return F.get("cells", (F.array_position("names", name) - 1).cast("int"))


def file_names(listing: DataFrame) -> DataFrame:
    """Select each ``file`` path from a batch or streaming binary file source, without opening the files."""
    return listing.select(F.col("_metadata.file_path").alias("file"))


def restore_files(lines: DataFrame, folder: str) -> None:
    """Restore CSV files into a folder from archived ``file_id``, ``line_no`` and ``line_text`` rows.

    Each file is named ``archived=<file_id>_<part>.csv``; see ``archived_file_id``. A file too large for one task is
    split into consecutive parts, each starting with the header. All files appear atomically. On a file system that only
    Spark can access, each is written to a partition folder ``archived=<file_id>_<part>`` instead, which is much slower.
    """
    files = Series.of(lines, ["file_id"], ["line_no"]).number_blocks("part")
    lines = files.rows
    if files.is_split:
        header = Farthest(F.when(~_is_blank(F.col("line_text")), F.col("line_text")))
        parts = files.long().before(header=header).rows.groupBy("file_id", "part")
        part_headers = parts.agg(
            F.min_by("header", "line_no").alias("line_text")
        ).dropna()
        lines = lines.unionByName(part_headers, allowMissingColumns=True)
    named_lines = lines.withColumn(
        "archived", F.format_string("%d_%06d", "file_id", "part")
    )
    partitioned = named_lines.repartition(shuffle_tasks(lines.sparkSession), "archived")
    ordered = partitioned.sortWithinPartitions("archived", F.asc_nulls_first("line_no"))
    target = Folder(lines.sparkSession, folder)
    write_id = uuid.uuid4().hex
    if _can_open(target.root_uri):
        staging_dir = Folder(target.spark, target / f"_pending-{write_id}").create()
        encoded = ordered.select(
            "archived",
            F.concat_ws("", "line_text", F.lit("\n")).cast("binary").alias("line"),
        )
        encoded.mapInArrow(
            partial(_write_files, staging_dir.uri), "files bigint"
        ).collect()
        target.rename(f"_pending-{write_id}", write_id)
    else:
        ordered.select("archived", "line_text").write.mode("append").partitionBy(
            "archived"
        ).text(folder)


def archived_file_id() -> Column:
    """Extract a restored file's ``file_id`` from its path in the ``file`` column."""
    return (
        F.regexp_extract("file", r"/archived=(-?\d+)_\d+(?:\.csv|/[^/]+)$", 1)
        .try_cast("bigint")
        .alias("file_id")
    )


def _read_headers(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    spark = files.sparkSession
    if _can_open(Folder(spark, paths[0]).root_uri):
        first_lines = (
            files.coalesce(2 * cores(spark))
            .mapInPandas(_read_first_lines, "file string, line string")
            .dropna()
        )
    else:
        first_lines = _scan_first_lines(
            spark.read.options(**ALL_SUBFOLDERS).text(list(paths))
        )
    names = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(_HEADER_CELL_PATTERN)
    )
    return materialize(
        first_lines.select("file", F.transform(names, _unquote).alias("names"))
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlsplit(uri).path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _can_open(uri: str) -> bool:
    """Return whether Arrow can access the URI. For some file systems, only Spark has the connector or credentials."""
    try:
        filesystem, path = _resolve_filesystem(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (ArrowException, OSError):
        return False


def _write_files(uri: str, batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
    """Write a partition's sorted lines to their target files. A task retry overwrites them with identical content."""
    filesystem, root = _resolve_filesystem(uri)
    task, n_files = TaskContext.get(), 0
    folder = f"{root}/{task.partitionId():06d}"
    temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
    lines = (
        line
        for batch in batches
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    for n_files, (name, file_lines) in enumerate(
        groupby(lines, itemgetter(0)), start=1
    ):
        if n_files == 1:
            filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_SIZE) as file:
            file.writelines(map(itemgetter(1), file_lines))
        filesystem.move(temp_path, f"{folder}/archived={name}.csv")
    yield RecordBatch.from_pydict({"files": [n_files]})


def _read_first_lines(listings: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def read_first_line(uri: str) -> str | None:
        filesystem, path = _resolve_filesystem(uri)
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", errors="replace"
        ) as lines:
            return next(
                (
                    line.removesuffix("\n")
                    for line in lines
                    if re.search(_VISIBLE_CHAR_PATTERN, line)
                ),
                None,
            )

    return (
        listing.assign(line=listing["file"].map(read_first_line))
        for listing in listings
    )


def _scan_first_lines(text: DataFrame) -> DataFrame:
    """Find each file's first non-blank line with a full scan. Only one line per file split and chunk is shuffled."""
    lines = text.where(~_is_blank(F.col("value"))).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.make_valid_utf8("value").alias("line"),
    )
    candidates = lines.mapInPandas(
        lambda chunks: (chunk.drop_duplicates(FILE_ORDER[:2]) for chunk in chunks),
        lines.schema,
    )
    return candidates.groupBy("file").agg(
        F.min_by("line", F.struct("split_start", "line_no")).alias("line")
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(_VISIBLE_CHAR_PATTERN)


def _unquote(name: Column) -> Column:
    unquoted = F.replace(
        name.substr(F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(name.rlike(r'\A".*"\z'), unquoted).otherwise(name)
