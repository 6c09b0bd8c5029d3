"""Build training text from a chat service's event log, using only built-in Spark functions.

The log has one row per event: `conv_id`, the `turn` and `message_id` of the affected message, a
`seq` that orders the events, and the event's `kind`, `role` and `text`.

    message      creates a message, with its role and optional initial text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the current response and restarts it, with optional initial text
    delete       removes the message until it is created, edited or regenerated again

The log is partitioned by conversation once, so replay and rendering need no further shuffle. Very
long conversations are split into parts, so that no task or row has to hold an entire one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.sources.filesystem import held

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024

# Applied in this order and undone in reverse. Every special token begins with `<|`.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
# A newline terminates the role, so newlines inside the role must be escaped.
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_PART_KEY = ("conv_id", "part")
_MESSAGE_ORDER = ("turn", "message_id")


def part_of_turn(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the zero-based index of the conversation part containing `turn`. Never null."""
    return F.expr(f"greatest(turn, 0) div {turns_per_part}")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log into final messages: `conv_id`, `part`, `turn`, `message_id`, `role`, `text`.

    Duplicate events are applied once. Distinct events with the same `seq` are ordered by kind and
    text, with deltas last. Events with a null or unknown kind are skipped, and null text is treated
    as empty. The role is the last non-null one, or empty if there is none. Null is a valid id, and
    a null `seq` or `turn` sorts first. Other columns are ignored.
    """
    message_key = (*_PART_KEY, *_MESSAGE_ORDER)
    partitioned_events = (
        events.filter(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .select(
            "conv_id",
            part_of_turn(turns_per_part).alias("part"),
            *_MESSAGE_ORDER,
            F.struct(
                "seq",
                (F.col("kind") == DELTA).alias("appends"),
                "kind",
                F.coalesce("text", F.lit("")).alias("text"),
                "role",
            ).alias("event"),
        )
        .repartition(*_PART_KEY)
    )
    histories = partitioned_events.groupBy(*message_key).agg(
        F.sort_array(F.collect_set("event")).alias("events")
    )

    # Track how many trailing events make up the text, to avoid copying the text at every step.
    def apply_event(state: Column, event: Column) -> Column:
        return F.struct(
            F.coalesce(event.role, state.role).alias("role"),
            F.when(event.appends, state.live + 1).otherwise(1).alias("live"),
            F.when(event.appends, state.deleted)
            .otherwise(event.kind == DELETE)
            .alias("deleted"),
        )

    initial_state = F.expr("named_struct('role', '', 'live', 0, 'deleted', false)")
    text = F.expr("array_join(slice(events.text, -state.live, state.live), '')")
    return (
        histories.withColumn("state", F.aggregate("events", initial_state, apply_event))
        .filter(~F.col("state.deleted"))
        .select(*message_key, "state.role", text.alias("text"))
    )


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render replayed messages as one row per part: `conv_id`, `part`, `text` and `loss_spans`.

    A turn consists of `TURN_START`, the role, a newline, the text and `TURN_END`. Roles and texts
    are escaped to prevent turn injection. The loss mask has one span for the text of each
    `trained_role` turn: a zero-based `start` and a `length`, both in code points.
    """
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    body = _escape(F.col("text"), _TEXT_ESCAPES)
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*_MESSAGE_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_start = (
        F.sum(F.length("rendered")).over(cumulative_window)
        - len(TURN_END)
        - F.col("length")
    )
    span = F.when(F.col("role") == trained_role, F.struct("start", "length")).alias(
        "span"
    )
    turns = F.sort_array(F.collect_list(F.struct("start", "rendered", span)))
    return (
        messages.select(*_PART_KEY, *_MESSAGE_ORDER, "role", body.alias("body"))
        .withColumn("rendered", F.concat(header, "body", F.lit(TURN_END)))
        .withColumn("length", F.length("body"))
        .withColumn("start", body_start.cast("int"))
        .groupBy(*_PART_KEY)
        .agg(turns.alias("turns"))
        .select(
            *_PART_KEY,
            F.array_join("turns.rendered", "").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body_length = F.length(turn) - F.length(role) - 1 - len(TURN_END)
        body = F.substring(turn, F.length(role) + 2, body_length)
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(body, _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(F.substring(text, span.start + 1, span.length), _TEXT_ESCAPES)

    return F.array_join(F.transform(loss_spans, extract_span), "")


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and return counts and SHA-256 digests for each.

    `turns_sha256` hashes the role, a newline, the text and a newline for every turn. `loss_sha256`
    hashes the text covered by the loss mask. Single-part conversations are hashed without
    regrouping. Spark only hashes whole values, so unlike rendering, this audit requires all parts
    of a multi-part conversation to fit in one row.
    """

    def format_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    def parse_parts(parts: DataFrame) -> DataFrame:
        return parts.withColumn("turns", parse_turns(F.col("text"))).select(
            *_PART_KEY,
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("turns", format_turn), "").alias("lines"),
            extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
            F.length("text").cast("long").alias("formatted_chars"),
        )

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        )

    rendered = rendered.select(*_PART_KEY, "text", "loss_spans")
    multi_part_ids = held(
        rendered.filter("part > 0").select("conv_id").distinct()
    ).toDF("continued")
    join_condition = F.col("conv_id").eqNullSafe(F.col("continued"))
    single_part, multi_part = (
        parse_parts(rendered.join(multi_part_ids, join_condition, how))
        for how in ("left_anti", "left_semi")
    )
    merged = multi_part.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(concat_parts(name).alias(name) for name in ("lines", "loss")),
    )
    return merged.unionByName(single_part.drop("part")).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
