"""Reconstruct conversations from event logs and render them for training, using the DataFrame API.

A log has one row per event:

- `conv_id`, `turn` and `message_id` identify the message, and `seq` gives the event order.
- `kind` is `delta` for streamed text, `edit` for replacement text, `regenerate` for a new attempt that later
  deltas append to, or `delete`. Any other kind, including null, adds no text; `open` usually provides the `role`.
- `role` and `text`.

Conversations are processed in parts of a fixed number of turns. Nearly all fit in one part, while very long ones
are split across many tasks and rows. Event compaction and rendering share a single shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

OPEN = "open"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 1024
LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the message format, `<|start|>role\\ntext<|end|>\\n`, and the roles included in the loss mask.

    To prevent marker injection, an extra backslash is inserted wherever `<` is followed by zero or more backslashes
    and `|`. All other text is unchanged. Roles are percent-encoded, which doesn't affect plain names.
    """

    start: str = "im_start"
    end: str = "im_end"
    loss_roles: tuple[str, ...] = ("assistant",)

    @property
    def opener(self) -> str:
        """The start marker that precedes a message's role."""
        return f"<|{self.start}|>"

    @property
    def closer(self) -> str:
        """The end marker and newline that follow a message's text."""
        return f"<|{self.end}|>\n"


def compact_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: `conv_id`, `part`, `turn`, `message_id`, `first_seq`, `role` and `text`.

    Events are applied in `seq` order, nulls first, with ties broken by kind, text and role. Duplicate events are
    applied once. A message takes its first non-null role, and a missing role or text becomes an empty string.
    Deleted messages are dropped unless a later edit or regeneration restores them. Null IDs are grouped like any
    other value, and null turns form the last part of a conversation.
    """
    turn = col("turn").cast("long")
    part = coalesce(call_function("div", turn, lit(turns_per_part)), lit(LAST_PART))
    log_df = events_df.select(
        "conv_id", part.alias("part"), turn, "message_id", "seq", "kind", "text", "role"
    )

    message_keys = ["conv_id", "part", "turn", "message_id"]
    event_columns = ["seq", "kind", "text", "role"]
    window = Window.partitionBy(*message_keys).orderBy(*event_columns)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_count = count_if(col("kind").isin(EDIT, REGENERATE, DELETE))
    annotated_df = log_df.repartition("conv_id", "part").withColumns(
        {
            "step": row_number().over(window),
            "is_repeat": lead(struct(*event_columns))
            .over(window)
            .eqNullSafe(struct(*event_columns)),
            "is_current": reset_count.over(cumulative_window)
            == reset_count.over(full_window),
            "first_seq": F.min("seq").over(full_window),
            "speaker": coalesce(
                first("role", ignorenulls=True).over(full_window), lit("")
            ),
        }
    )

    chunk = when(col("kind").isin(DELTA, EDIT, REGENERATE), struct("step", "text"))
    text = array_join(sort_array(collect_list(chunk))["text"], "")
    current_df = annotated_df.filter(col("is_current") & ~col("is_repeat"))
    compacted_df = current_df.groupBy(
        *message_keys, "first_seq", col("speaker").alias("role")
    ).agg(text.alias("text"), count_if(col("kind") == DELETE).alias("deletions"))
    return compacted_df.filter(col("deletions") == 0).drop("deletions")


def render_messages(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render compacted messages as one row per `conv_id` and `part`, with `n_turns`, `text` and `loss_spans`.

    Messages are ordered by turn, `first_seq`, role and text. Each span gives the zero-based `start` and `length`,
    in code points, of one text in the loss mask. Concatenating the parts in order gives the full conversation.
    """
    header = concat(lit(template.opener), url_encode("role"), lit("\n"))
    escaped_df = messages_df.withColumns(
        {"header": header, "body": escape_markers(col("text"))}
    )
    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "first_seq", "role", "text"
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length_after_header = length("body") + len(template.closer)
    start = (
        F.sum(length("header") + length_after_header).over(cumulative_window)
        - length_after_header
    )
    spans_df = escaped_df.withColumns(
        {"start": start, "length": length("body").cast("long")}
    )

    rendered = struct(
        "start", concat("header", "body", lit(template.closer)).alias("text")
    )
    loss_span = when(
        col("role").isin(list(template.loss_roles)), struct("start", "length")
    )
    return spans_df.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(rendered))["text"], "").alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compact and render an event log. Empty logs and fully deleted conversations produce no rows."""
    return render_messages(compact_events(events_df, turns_per_part), template)


def escape_markers(text: Column) -> Column:
    """Escape anything that looks like the start of a template marker."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape_markers(text: Column) -> Column:
    """Restore text escaped by `escape_markers`."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(template.opener) + 1)))
        return struct(
            role.alias("role"),
            unescape_markers(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, rf"\Q{template.closer}\E"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return transform(
        spans,
        lambda span: unescape_markers(
            substr(formatted, span["start"] + 1, span["length"])
        ),
    )
