r"""Reconstruct conversations from their event logs, and render them for training.

An event has `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. The first three
form the message key, and `seq` orders that message's events:

- `message` creates it, `edit` overwrites it, and `regenerate` restarts it with the event's text;
- `delta` appends streamed text;
- `delete` removes it until it is written again.

A turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Within the text, `<|` is escaped as
`<\|`, and sequences that already look escaped get one more backslash. This prevents text from
injecting turn delimiters and makes rendering exactly reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    floor,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from gradewood.llm.arrays import bind, prefix_scan
from gradewood.llm.documents import text_or_empty
from gradewood.llm.spans import substring_utf32, encode_utf32

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 1024
# A message's events are pre-aggregated in buckets of 2**SEQ_RUN_BITS sequence numbers.
SEQ_RUN_BITS = 12

_MESSAGE_KEY = ("conv_id", "turn", "message_id")


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert a table of completed turns (`conv_id`, `turn`, `role`, `text`) to an event log.

    Each row becomes a separate message. Rows within a turn are ordered by role, then text.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return turns.select(
        "conv_id",
        "turn",
        row_number().over(turn_window).alias("message_id"),
        lit(0).cast("long").alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Reduce an event log to its messages: `conv_id`, `turn`, `message_id`, `role` and `text`.

    Merging events yields another event, so aggregation runs in two stages: within `seq` buckets,
    then across them. No task collects all events of a conversation or of a heavily edited message.

    Events are deduplicated, and unknown kinds are ignored. A null `seq` sorts first. For equal
    `seq`, deltas sort last; remaining ties are broken by kind, role and text. The role is the last
    non-null one, or empty. Null text is treated as empty, and null is a valid key value.
    """
    event = struct(
        col("seq").cast("long").alias("seq"),
        (col("kind") == "delta").alias("appends"),
        "kind",
        "role",
        text_or_empty().alias("text"),
    )
    merged_event = bind(sort_array(collect_set("event")), _merge_events).alias("event")
    return (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .select(*_MESSAGE_KEY, event.alias("event"))
        .groupBy(*_MESSAGE_KEY, shiftright("event.seq", SEQ_RUN_BITS))
        .agg(merged_event)
        .groupBy(*_MESSAGE_KEY)
        .agg(merged_event)
        .filter(col("event.kind") != "delete")
        .select(
            *_MESSAGE_KEY, coalesce("event.role", lit("")).alias("role"), "event.text"
        )
    )


def _merge_events(events: Column) -> Column:
    """Merge a sorted array of events into a single equivalent event."""
    last_write = array_position(reverse(events["appends"]), False).cast("int")
    n_effective = when(last_write > 0, last_write).otherwise(size(events))
    effective_events = F.slice(events, -n_effective, n_effective)
    return struct(
        element_at(events, -1)["seq"].alias("seq"),
        (last_write == 0).alias("appends"),
        effective_events[0]["kind"].alias("kind"),
        try_element_at(array_compact(events["role"]), lit(-1)).alias("role"),
        array_join(effective_events["text"], "").alias("text"),
    )


def format_chats(
    events: DataFrame,
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log as conversations: `conv_id`, `part`, `formatted` and `loss_mask`.

    Messages are ordered by turn (nulls first), then by `message_id`. A conversation is one row,
    part 0, unless its turn numbers reach `turns_per_part`, in which case it is split into parts to
    bound row size. `loss_mask` lists the `start` and `end` offsets, in code points of `formatted`,
    of each `target_role` text. A conversation without messages produces no row, and other columns
    of the log are ignored. See `reconstruct_messages` for edge cases.
    """
    turn_struct = struct(
        "turn",
        "message_id",
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("header"),
        escape(col("text")).alias("body"),
        (col("role") == target_role).alias("learned"),
    )
    part = floor(greatest("turn", lit(0)) / turns_per_part).alias("part")
    parts = (
        reconstruct_messages(events)
        .groupBy("conv_id", part)
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    rendered = transform(
        "turns", lambda t: concat(t["header"], t["body"], lit(TURN_END))
    )
    offsets = prefix_scan(
        transform(rendered, length), lit(0), lambda total, n: total + n
    )

    def get_loss_span(turn: Column, turn_start: Column) -> Column:
        start = turn_start + length(turn["header"])
        span = struct(start.alias("start"), (start + length(turn["body"])).alias("end"))
        return when(turn["learned"], span)

    return parts.select(
        "conv_id",
        "part",
        array_join(rendered, "").alias("formatted"),
        array_compact(zip_with("turns", offsets, get_loss_span)).alias("loss_mask"),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of `role` and `text` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substr(left(turn, length(turn) - len(TURN_END)), length(role) + 2)
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    turns = F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Return all text covered by a loss mask, unescaped and concatenated."""

    def extract_spans(encoded: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: unescape(substring_utf32(encoded, span["start"], span["end"])),
        )

    return array_join(bind(encode_utf32(formatted), extract_spans), "")
