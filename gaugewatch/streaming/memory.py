"""Keyed state for streams: the streaming equivalent of a window over each key's preceding rows.

Each key has one small value in Spark's RocksDB state store, and a batch reads and writes state only for the keys it
contains. The source's batch size limit bounds the rows per key in one call. Each key and row is passed to Python as a
single JSON string, because Spark's serialization overhead is per value.

One state store access costs as much as processing dozens of rows. When each batch contains a large share of all keys,
or every row has a unique key, keys can be hashed into groups that share one state value and therefore one access. A
group's rows are then passed to Python in newline-delimited bundles.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from gaugewatch.functions.times import interval, to_micros
from gaugewatch.session import STATE_SETTINGS, cores, temporary_settings
from gaugewatch.sources.folders import Folder
from gaugewatch.streaming.recurrences import StateFields, LastTimestamp, Recurrence

RowFilter = Callable[[dict, StateFields], bool]
StateByKey = dict[tuple, tuple]

LAST_SEEN = "last_seen"
KEYS_PER_GROUP = 64

_STATE_NAME = "memory"
_MEMBERS = "_members"
_GROUPS_MARKER = "_groups="
_MIN_GROUPS_PER_CORE = 16
_BYPASS_BUCKETS = 64
_ROWS_PER_BUNDLE = 2_000
_BUNDLING_BYTES = 32 << 20
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class StateExpiry:
    """Event-time TTL: a key's state expires after more than ``silence`` without a row, measured on column ``time``.

    The key's next row then starts from empty state. The ``last_seen`` state field holds the previous row's timestamp.
    The stream must be out of order by no more than ``lateness``.
    """

    time: str
    silence: timedelta
    lateness: timedelta = timedelta(minutes=10)


def with_keyed_state(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    recurrences: Sequence[Recurrence],
    expiry: StateExpiry | None = None,
    initial: DataFrame | None = None,
    row_filter: RowFilter | None = None,
    bypass: Column | None = None,
    groups: int | None = None,
) -> DataFrame:
    """Add a ``memory`` struct column holding the recurrences' state for each row's key, before that row is applied.

    Within a batch, a key's rows are sorted by ``order_by``, with nulls last. ``initial`` is a table of keys and state
    fields, loaded when the checkpoint is new. ``row_filter`` selects the rows to return, given a row and its state.
    Rows matching ``bypass`` skip the state store and are returned with a null ``memory``, which avoids reading the
    stream a second time for them.

    ``groups`` hashes keys of primitive types into that many state values without changing the result; see
    ``state_groups_for_key_count``. The count must not change for an existing checkpoint; see ``resolve_state_groups``.
    """
    if expiry is not None:
        recurrences = [*recurrences, LastTimestamp(expiry.time, LAST_SEEN)]
    processor_cls = _StateProcessor if groups is None else _GroupedStateProcessor
    processor = processor_cls(
        tuple(keys), tuple(order_by), tuple(recurrences), expiry, row_filter
    )
    result_type = (
        StructType().add("row", "string").add(_STATE_NAME, processor.memory_schema())
    )
    output_schema = StructType().add("results", ArrayType(result_type))

    key = _state_key(stream, keys, groups)
    if bypass is not None:
        key = F.when(
            bypass, F.pmod(F.hash(*order_by), F.lit(_BYPASS_BUCKETS)).cast("string")
        ).otherwise(key)
    time_cols, time_mode = (
        ([], "None")
        if expiry is None
        else ([F.col(expiry.time).alias("clock")], "EventTime")
    )
    keyed_df = stream.select(
        key.alias("key"), _to_json(stream, stream.columns).alias("row"), *time_cols
    )
    if groups is not None:
        keyed_df = keyed_df.mapInArrow(_bundle_rows, keyed_df.schema)
    if expiry is not None:
        keyed_df = keyed_df.withWatermark("clock", interval(expiry.lateness))
    if initial is not None:
        initial = processor.initial_values(
            initial, _state_key(initial, keys, groups).alias("key")
        ).groupBy("key")
    results_df = keyed_df.groupBy("key").transformWithState(
        processor, output_schema, "append", time_mode, initial
    )
    return _from_json(
        results_df.select(F.inline("results")), "row", stream.schema, _STATE_NAME
    )


def state_groups_for_key_count(spark: SparkSession, n_keys: int) -> int:
    """Return a suitable ``groups`` value for a stream that holds state for about ``n_keys`` keys at a time."""
    return max(cores(spark) * _MIN_GROUPS_PER_CORE, n_keys // KEYS_PER_GROUP)


def state_groups_for_table(df: DataFrame, keys: Sequence[str]) -> int:
    """Return a suitable ``groups`` value for a table's approximate distinct key count."""
    return state_groups_for_key_count(
        df.sparkSession, df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    )


def resolve_state_groups(
    spark: SparkSession, checkpoint: str, groups: int | None
) -> int | None:
    """Return the group count a checkpoint was created with. For a new checkpoint, persist and return ``groups``."""
    folder = Folder(spark, checkpoint)
    if marker := next(folder.find(f"{_GROUPS_MARKER}*"), None):
        return int(marker.removeprefix(_GROUPS_MARKER))
    if groups is None or folder.has("offsets"):
        return None
    folder.create().mark(f"{_GROUPS_MARKER}{groups}")
    return groups


def read_state(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """Read the keys and state fields from a stream's checkpoint into a DataFrame with the columns of ``schema``."""
    output_schema = StructType.fromDDL(schema)
    if next(Folder(spark, checkpoint).find("commits/[0-9]*"), None) is None:
        return spark.createDataFrame([], output_schema)
    with temporary_settings(spark, STATE_SETTINGS):
        state_df = (
            spark.read.format("statestore")
            .option("stateVarName", _STATE_NAME)
            .load(checkpoint)
        )
    value_cols = state_df.select("value.*").columns
    if value_cols == [_MEMBERS]:
        return _explode_group_state(state_df.select(f"value.{_MEMBERS}"), output_schema)
    keys = StructType(
        [field for field in output_schema if field.name not in value_cols]
    )
    return (
        _from_json(state_df, "key.key", keys, "value")
        .select(*keys.names, "value.*")
        .select(*output_schema.names)
    )


def _explode_group_state(state_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode grouped state values into one row per key."""
    arrays = StructType(
        [
            StructField(field.name, ArrayType(field.dataType))
            for field in _serialized_schema(schema)
        ]
    )
    parsed = F.from_json(
        _MEMBERS, StructType().add("keys", arrays).add("fields", arrays), _JSON_OPTIONS
    )
    array_cols = (
        F.coalesce(F.col("keys")[name], F.col("fields")[name]).alias(name)
        for name in schema.names
    )
    exploded_df = state_df.select(F.inline(F.array(parsed))).select(
        F.inline(F.arrays_zip(*array_cols))
    )
    return _restore_timestamps(exploded_df.toDF(*schema.names), schema)


def _bundle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate rows by ``key`` into newline-delimited bundles, each with its maximum ``clock`` if present."""
    for first_batch in batches:
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _BUNDLING_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        time_cols = first_batch.schema.names[2:]
        aggregates = [("row", "list"), *((name, "max") for name in time_cols)]
        for chunk in (
            pa.Table.from_batches(buffer).sort_by("key").to_batches(_ROWS_PER_BUNDLE)
        ):
            bundles = (
                pa.table(chunk).group_by("key", use_threads=False).aggregate(aggregates)
            )
            max_times = {name: bundles[f"{name}_max"] for name in time_cols}
            json_lines = pc.binary_join(bundles["row_list"], "\n")
            yield from pa.table(
                {"key": bundles["key"], "row": json_lines, **max_times}
            ).to_batches()


def _state_key(df: DataFrame, keys: Sequence[str], groups: int | None) -> Column:
    key = _to_json(df, keys)
    return (
        key
        if groups is None
        else F.concat(F.lit("#"), F.pmod(F.xxhash64(key), F.lit(groups)).cast("string"))
    )


def _to_json(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize columns losslessly to a JSON object, with timestamps as epoch microseconds and floats as doubles."""

    def encode_column(field: StructField) -> Column:
        if field.dataType == TimestampType():
            return F.unix_micros(field.name)
        return (
            F.col(field.name).cast("double")
            if field.dataType == FloatType()
            else F.col(field.name)
        )

    return F.to_json(
        F.struct(*(encode_column(df.schema[name]).alias(name) for name in columns)),
        _JSON_OPTIONS,
    )


def _from_json(
    df: DataFrame, json_col: str, schema: StructType, extra_col: str
) -> DataFrame:
    parsed = df.select(
        F.inline(
            F.array(F.from_json(json_col, _serialized_schema(schema), _JSON_OPTIONS))
        ),
        extra_col,
    )
    return _restore_timestamps(parsed, schema)


def _serialized_schema(schema: StructType) -> StructType:
    time_cols = _timestamp_columns(schema)
    return StructType(
        [
            StructField(field.name, LongType()) if field.name in time_cols else field
            for field in schema
        ]
    )


def _restore_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        {name: F.timestamp_micros(name) for name in _timestamp_columns(schema)}
    )


def _timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampType()]


@dataclass
class _StateProcessor(StatefulProcessor):
    """Applies a batch to one state value, which has one timer if expiry is set. Numeric keys are bypass buckets."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    recurrences: tuple[Recurrence, ...]
    expiry: StateExpiry | None
    screen: RowFilter | None

    def blank(self) -> StateFields:
        return {
            name: value
            for recurrence in self.recurrences
            for name, value in recurrence.blank().items()
        }

    def memory_schema(self) -> StructType:
        types = {
            name: LongType() if isinstance(value, int) else DoubleType()
            for name, value in self.blank().items()
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def state_schema(self) -> StructType:
        return self.memory_schema()

    def initial_values(self, initial: DataFrame, key: Column) -> DataFrame:
        return initial.select(key, *self.blank())

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            _STATE_NAME, self.state_schema()
        )
        self._blank, self._silence = self.blank(), self.expiry and to_micros(
            self.expiry.silence
        )

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        self._store(
            {(): tuple(initialState[name] for name in self._blank)}, needs_timer=True
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        json_rows = [line for row in rows for line in row[1].split("\n")]
        if key[0].isdigit():
            results = [(json_row, None) for json_row in json_rows]
        else:
            state_value = self._state.get()
            state_by_key = {} if state_value is None else self._decoded(state_value)
            results = self._advance(state_by_key, json_rows)
            self._store(state_by_key, needs_timer=state_value is None)
        for offset in range(0, len(results), _ROWS_PER_BUNDLE):
            yield Row(results=tuple(results[offset : offset + _ROWS_PER_BUNDLE]))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        if unexpired := self._alive(
            self._decoded(self._state.get()), timerValues.getCurrentWatermarkInMs()
        ):
            self._store(unexpired, needs_timer=True)
        else:
            self._state.clear()
        return iter(())

    def _advance(
        self, state_by_key: StateByKey, json_rows: list[str]
    ) -> list[tuple[str, StateFields]]:
        """Update ``state_by_key`` in place and return the rows that pass the filter, each with its prior state."""
        rows = json.loads(f"[{','.join(json_rows)}]")
        row_keys = self._owners(rows)
        empty_state = self._blank
        expiry = self.expiry
        row_filter = self.screen
        updates, results = {}, []
        for index in self._places(rows):
            row, key = rows[index], row_keys[index]
            state = updates.get(key)
            if state is None:
                state = (
                    dict(zip(empty_state, state_by_key[key], strict=True))
                    if key in state_by_key
                    else empty_state
                )
            if (
                expiry is not None
                and row[expiry.time] - state[LAST_SEEN] > self._silence
            ):
                state = empty_state
            if row_filter is None or row_filter(row, state):
                results.append((json_rows[index], state))
            for recurrence in self.recurrences:
                state = state | recurrence.advance(state, row)
            updates[key] = state
        state_by_key.update(
            (key, tuple(state.values())) for key, state in updates.items()
        )
        if expiry is not None:
            # This is a lower bound on the next watermark, so keys that expire by then can be evicted before the write.
            cutoff_ms = (
                max(state[LAST_SEEN] for state in updates.values())
                - to_micros(expiry.lateness)
            ) // 1000
            for key in (
                state_by_key.keys() - self._alive(state_by_key, cutoff_ms).keys()
            ):
                del state_by_key[key]
        return results

    def _places(self, rows: list[dict]) -> list[int]:
        """Return the row indices sorted by the ``order`` columns, with nulls last."""
        indices = list(range(len(rows)))
        for name in reversed(self.order):
            values = [row.get(name) for row in rows]
            sort_keys = (
                [(value is None, value) for value in values]
                if None in values
                else values
            )
            indices.sort(key=sort_keys.__getitem__)
        return indices

    def _owners(self, rows: list[dict]) -> list[tuple]:
        """Return each row's key within the state value, which is an empty tuple for ungrouped state."""
        return [()] * len(rows)

    def _decoded(self, state_value: tuple) -> StateByKey:
        return {(): state_value}

    def _encoded(self, state_by_key: StateByKey) -> tuple:
        return state_by_key[()]

    def _store(self, state_by_key: StateByKey, needs_timer: bool) -> None:
        self._state.update(self._encoded(state_by_key))
        if self.expiry is not None and needs_timer:
            self._handle.registerTimer(min(map(self._due_ms, state_by_key.values())))

    def _alive(self, state_by_key: StateByKey, watermark_ms: int) -> StateByKey:
        return {
            key: state
            for key, state in state_by_key.items()
            if self._due_ms(state) > watermark_ms
        }

    def _due_ms(self, state: tuple) -> int:
        last_seen = state[-1]
        return (last_seen + self._silence) // 1000 + 1


class _GroupedStateProcessor(_StateProcessor):
    """Stores a group's keys and their state fields as a single column-oriented JSON string."""

    def state_schema(self) -> StructType:
        return StructType().add(_MEMBERS, "string")

    def initial_values(self, initial: DataFrame, key: Column) -> DataFrame:
        state_cols = (
            F.col(field.name).cast(field.dataType) for field in self.memory_schema()
        )
        member = F.struct(_to_json(initial, self.keys), *state_cols)
        return initial.groupBy(key).agg(F.collect_list(member).alias("members"))

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        members = [tuple(member.values()) for member in initialState["members"]]
        row_keys = self._owners([json.loads(member[0]) for member in members])
        self._store(
            {
                row_key: member[1:]
                for row_key, member in zip(row_keys, members, strict=True)
            },
            needs_timer=True,
        )

    def _owners(self, rows: list[dict]) -> list[tuple]:
        return list(
            zip(*(map(itemgetter(name), rows) for name in self.keys), strict=True)
        )

    def _decoded(self, state_value: tuple) -> StateByKey:
        keys, states = (
            zip(*columns.values(), strict=True)
            for columns in json.loads(state_value[0]).values()
        )
        return dict(zip(keys, states, strict=True))

    def _encoded(self, state_by_key: StateByKey) -> tuple:
        keys = dict(zip(self.keys, zip(*state_by_key, strict=True), strict=True))
        fields = dict(
            zip(self._blank, zip(*state_by_key.values(), strict=True), strict=True)
        )
        return (json.dumps({"keys": keys, "fields": fields}, separators=(",", ":")),)
