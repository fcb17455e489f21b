"""Reconstruct chat transcripts for training from a chat service's event log.

The log records changes rather than final state: responses arrive as streamed deltas, users edit
their prompts, and responses are regenerated. :func:`reconstruct` aggregates the log into final
messages and :func:`render` formats them as ChatML with a loss mask. Both use built-in functions.

Typical conversations are shuffled once, then aggregated and rendered within their partition. A
conversation too large for one task is aggregated per message, numbered per range and rendered in
parts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    instr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from orderlake.llm.expressions import null_to_empty
from orderlake.operators.skew import HOT_KEY_ROWS
from orderlake.operators.timeline import Timeline

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
# Events with the same sequence number take effect in this order.
EVENT_KINDS = (MESSAGE, EDIT, REGENERATE, DELTA, DELETE)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_MAX_SEQ = (1 << 63) - 1


def reconstruct(
    events: DataFrame, hot_conversation_events: int = HOT_KEY_ROWS
) -> DataFrame:
    """Reduce :data:`EVENT_SCHEMA` events to ``conv_id``, ``turn`` (0-based), ``role``, ``text``.

    ``message`` sets a message's text and ``delta`` appends to it. ``edit`` and ``regenerate``
    replace the text and rewind the conversation, discarding messages started since that message.
    ``delete`` removes a message. Messages are ordered by their first event and use their first
    non-null role.

    Duplicate events are dropped, as are events with an unknown or null kind. A null ``seq`` sorts
    last; ties are broken by :data:`EVENT_KINDS` order, then by text and message id. Null texts and
    roles become empty strings, and null ids are treated as regular keys. An empty log or a
    conversation without messages produces no rows. Texts are never truncated, and extra columns
    are ignored.
    """
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        coalesce("seq", lit(_MAX_SEQ)).alias("seq"),
        "message_id",
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )

    def build_turns(df: DataFrame, timeline: Timeline) -> DataFrame:
        messages = timeline.previous_max(
            _fold_messages(df), "rewound_at", col("rewinds_at")
        )
        is_discarded = coalesce(col("rewound_at") > col("begun_at"), lit(False))
        final_messages = messages.filter(~is_discarded & ~col("deleted"))
        numbered = timeline.running_total(final_messages, "number", lit(1))
        return numbered.select(
            "conv_id", (col("number") - 1).alias("turn"), "role", "text"
        )

    message_timeline = Timeline(["conv_id"], ["begun_at", "message_id"])
    return message_timeline.apply(valid_events, build_turns, hot_conversation_events)


def render(
    messages: DataFrame, turns_per_part: int = 256, train_on_turn_end: bool = False
) -> DataFrame:
    """Format final messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A conversation of up to ``turns_per_part`` turns fits in part 0; a longer one is split into
    consecutive parts. Each span (``start``, ``stop``) holds 0-based code point offsets into
    ``formatted`` and covers one assistant text, plus its end marker if ``train_on_turn_end`` is set.
    Texts are :func:`escaped <escape>` and roles are percent-encoded, so neither can inject a turn.
    """
    turn = struct(
        "turn",
        concat(lit(TURN_START), url_encode(null_to_empty("role")), lit("\n")).alias(
            "head"
        ),
        escape(null_to_empty("text")).alias("body"),
        col("role").eqNullSafe(TRAINED_ROLE).alias("trained"),
    )
    part = floor(col("turn") / turns_per_part).alias("part")
    parts = messages.groupBy("conv_id", part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    suffix = lit(TURN_END + "\n")
    rendered_turns = transform("turns", lambda t: concat(t["head"], t["body"], suffix))
    return parts.select(
        "conv_id",
        "part",
        array_join(rendered_turns, "").alias("formatted"),
        _loss_spans(col("turns"), len(TURN_END) if train_on_turn_end else 0).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Escape special tokens by inserting an extra backslash between ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse each turn back into the exact ``role`` and ``text`` passed to :func:`render`."""

    def parse_turn(rendered_turn: Column) -> Column:
        header_end = instr(rendered_turn, "\n")
        role = substring(
            rendered_turn, len(TURN_START) + 1, header_end - len(TURN_START) - 1
        )
        text = unescape(substr(rendered_turn, header_end + 1))
        return struct(url_decode(role).alias("role"), text.alias("text"))

    rendered_turns = split(formatted, rf"\Q{TURN_END}\E\n")
    return transform(array_remove(rendered_turns, ""), parse_turn)


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return transform(loss_spans, extract_span)


def _fold_messages(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per message, without collecting superseded text."""
    kind, seq = col("kind"), col("seq")
    sort_keys = [
        seq,
        array_position(lit(list(EVENT_KINDS)), kind).alias("rank"),
        col("text"),
    ]
    later_events_window = (
        Window.partitionBy("conv_id", "message_id")
        .orderBy(struct(*sort_keys).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = events.distinct().withColumn(
        "live", count_if(kind != DELTA).over(later_events_window) == 0
    )
    fragments = sort_array(collect_list(when(col("live"), struct(*sort_keys))))
    first_role = F.min(when(col("role").isNotNull(), struct(seq, "role")))["role"]
    return flagged.groupBy("conv_id", "message_id").agg(
        F.min(seq).alias("begun_at"),
        F.max(when(kind.isin(EDIT, REGENERATE), seq)).alias("rewinds_at"),
        bool_or(col("live") & (kind == DELETE)).alias("deleted"),
        null_to_empty(first_role).alias("role"),
        array_join(fragments["text"], "").alias("text"),
    )


def _loss_spans(turns: Column, trained_suffix_length: int) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        stop = start + length(turn["body"])
        span = struct(
            start.alias("start"), (stop + trained_suffix_length).alias("stop")
        )
        spans = when(turn["trained"], array_append(acc["spans"], span))
        return struct(
            (stop + len(TURN_END) + 1).alias("length"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start:int,stop:int>>")
    initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial, add_turn, lambda acc: acc["spans"])
