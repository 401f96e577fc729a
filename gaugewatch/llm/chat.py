r"""Rebuild conversations from event logs and render them as training text with a loss mask.

An event has ``conv_id``, ``seq`` (its position in the conversation's log), ``turn`` and ``message_id`` (the position
and id of the message it applies to), ``kind``, ``role`` and ``text``. The kinds are:

- ``start``, ``edit``, ``regenerate``: replace the message's text with the event's text;
- ``delta``: append the event's text;
- ``delete``: remove the message, unless a later event replaces its text.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent marker injection, roles are URL-encoded and
``<|`` in a text is escaped by inserting a backslash between the two characters. A pair that is already separated by
backslashes gets one more.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.frames import broadcast_if_small, text_or_empty
from gaugewatch.sources.folders import materialize_to_parquet

EVENT_KINDS = ("start", "delta", "edit", "regenerate", "delete")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256
_MESSAGE_KEYS = ("conv_id", "part", "turn", "message_id")


def format_chats(
    events: DataFrame,
    target_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
    fold_events: int = 1024,
) -> DataFrame:
    """Replay an event log and render its final messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each conversation is split into parts of ``part_turns`` turn numbers, which concatenate in order to its full text.
    The loss spans (zero-based ``start`` and ``length``, in code points within the part) cover exactly the texts of
    ``target_role``. Skewed parts are pre-aggregated in chunks of ``fold_events`` sequence numbers, which does not
    change the result.

    A null text or role is treated as empty, and events of a null or unknown kind are skipped. Null ids are valid keys.
    A null ``seq`` sorts first, and messages with a null ``turn`` form a final part whose number is null. Duplicate
    events are applied once. Ties are broken by kind, role and text for events, and by role and text for messages.
    Other columns are ignored, and empty input gives empty output.
    """
    messages = resolve_final_messages(events, part_turns, fold_events)
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    encoded_turns = F.transform(
        turns,
        lambda turn: F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")).alias(
                "head"
            ),
            escape(turn["text"]).alias("body"),
            (turn["role"] == target_role).alias("learned"),
        ),
    )
    parts = messages.groupBy("conv_id", "part").agg(encoded_turns.alias("turns"))
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    columns = {
        "formatted": F.array_join(rendered, ""),
        "loss_spans": _loss_spans(F.col("turns")),
    }
    return parts.withColumns(columns).drop("turns")


def resolve_final_messages(
    events: DataFrame, part_turns: int = TURNS_PER_PART, fold_events: int = 1024
) -> DataFrame:
    """Return each non-deleted message's ``conv_id``, ``part``, ``turn``, ``message_id`` and final role and text.

    Merging events is associative, so a part with more than ``fold_events`` events is pre-aggregated in chunks. No task
    then has to hold the full log of a long conversation or a heavily edited message.
    """
    log = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        F.floor(F.col("turn") / part_turns).alias("part"),
        "turn",
        "message_id",
        "seq",
        F.struct("kind", "role", text_or_empty().alias("text")).alias("event"),
    )
    log = log.withColumn("part_hash", F.xxhash64("conv_id", "part"))
    hot_keys = (
        log.groupBy("part_hash")
        .count()
        .where(F.col("count") > fold_events)
        .drop("count")
    )
    hot_keys = broadcast_if_small(materialize_to_parquet(hot_keys), 8)
    chunk = F.floor(F.col("seq") / fold_events).alias("stretch")
    compacted = (
        log.join(hot_keys, "part_hash", "left_semi")
        .groupBy(*_MESSAGE_KEYS, chunk)
        .agg(_merge_events())
    )
    unskewed = log.join(hot_keys, "part_hash", "left_anti").select(
        *_MESSAGE_KEYS, "seq", "event"
    )
    merged = (
        unskewed.union(compacted)
        .repartition("conv_id", "part")
        .groupBy(*_MESSAGE_KEYS)
        .agg(_merge_events())
    )
    active = merged.where(F.col("event.kind") != "delete")
    return active.select(
        *_MESSAGE_KEYS, F.coalesce("event.role", F.lit("")).alias("role"), "event.text"
    )


def escape(text: Column) -> Column:
    """Escape every sequence that could start a turn marker."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        head_and_body = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(head_and_body[0]).alias("role"),
            unescape(head_and_body[1]).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_END}\E"), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def _merge_events() -> Column:
    """Aggregate a group's events, in sequence order, into a single equivalent event."""

    def apply_event(state: Column, entry: Column) -> Column:
        event = entry["event"]
        is_delta = event["kind"] == "delta"
        return F.struct(
            F.when(is_delta, state["kind"]).otherwise(event["kind"]).alias("kind"),
            F.coalesce(event["role"], state["role"]).alias("role"),
            F.when(is_delta, F.concat(state["text"], event["text"]))
            .otherwise(event["text"])
            .alias("text"),
        )

    initial = F.struct(F.lit("delta"), F.lit(None), F.lit("")).cast(
        "struct<kind: string, role: string, text: string>"
    )
    return F.aggregate(
        F.sort_array(F.collect_set(F.struct("seq", "event"))), initial, apply_event
    ).alias("event")


def _loss_spans(turns: Column) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        appended = F.array_append(
            state["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["learned"], appended).otherwise(state["spans"])
        return F.struct(
            (start + length + len(TURN_END)).alias("end"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<end: int, spans: array<struct<start: int, length: int>>>"
    )
    return F.aggregate(turns, initial, add_turn)["spans"]
