"""Convert chat event logs to training texts with a loss mask, using only SQL expressions.

An event has ``conv_id``, ``turn`` (its message's position in the conversation), ``seq`` (its
position in the log), ``kind``, ``role`` and ``text``. The kinds are:

- ``message`` starts a message. Multiple messages in one turn are all kept, in log order.
- ``delta`` appends streamed text to the turn's latest message.
- ``edit`` and ``regenerate`` replace that message's text; later deltas append to the new text.
- ``delete`` removes the message, unless a later edit or regeneration restores it.

A null kind defaults to ``message`` and unknown kinds are ignored. A null role or text is treated as
empty. Null turns and sequence numbers sort last, and ties are broken by kind, role and text.
Identical events with the same ``seq`` are deduplicated as redeliveries; distinct events that share
a ``seq`` are all kept. Rows with a null ``conv_id`` form one conversation. Other columns are
ignored, and a conversation with no remaining messages produces no row. Texts are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lag,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from callcycle.llm.text import let, null_to_empty
from callcycle.skew import HotKeys

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start``, role, ``separator``, text, ``end``.

    Roles and texts are escaped by inserting a backslash after the first character of every marker
    and ``reserved`` string, and after every backslash. This prevents text from injecting a turn.
    """

    start: str = "<|start|>"
    separator: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} can't be told from text or other control strings"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not appear inside a rendered role or text."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        patterns = (
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

        def parse_turn(segment: Column) -> Column:
            role = substr(
                substring_index(segment, self.separator, 1), lit(len(self.start) + 1)
            )
            text = substring_index(segment, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _escape_regex(self.end)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages to a log with one ``message`` event per row, keeping duplicates."""
    return messages.selectExpr(
        "conv_id",
        "turn",
        "cast(null AS long) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def format_conversations(
    events: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return ``conv_id``, the ``formatted`` text and its ``loss_mask`` for each conversation.

    The mask lists the zero-based ``start`` and ``length``, in UTF-8 bytes, of each text from a
    trained role. Regular conversations need one shuffle. The events of a hot conversation are
    resolved per turn across tasks, and only its final messages are collected in one task, since
    the result is a single string (under 2 GB).
    """
    hot_keys = HotKeys(events, ["conv_id"])
    is_hot = hot_keys.contain(["conv_id"])
    regular_conversations = render_conversations(
        resolve_messages(events.filter(~is_hot).repartition("conv_id")), template
    )
    if not hot_keys:
        return regular_conversations
    return regular_conversations.unionByName(
        render_conversations(resolve_messages(events.filter(is_hot)), template)
    )


def resolve_messages(events: DataFrame) -> DataFrame:
    """Reduce events to ``conv_id``, ``turn``, ``message`` (number in the turn), role and text."""
    valid_events = events.select(
        "conv_id",
        "turn",
        "seq",
        coalesce("kind", lit("message")).alias("kind"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).filter(col("kind").isin(*EVENT_KINDS))
    kind = col("kind")
    message_key = ["conv_id", "turn", "message"]
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        asc_nulls_last("seq"), "kind", "role", "text"
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    dedup_key = when(isnotnull("seq"), struct("seq", "kind", "role", "text"))
    numbered_events = (
        valid_events.withColumn(
            "redelivered", dedup_key == lag(dedup_key).over(turn_window)
        )
        .filter("redelivered IS NOT TRUE")
        .withColumns(
            {
                "step": row_number().over(turn_window),
                "message": count_if(kind == "message").over(running_window),
                "revision": count_if(kind != "delta").over(running_window),
            }
        )
    )
    message_window = Window.partitionBy(*message_key)
    first_role = min_by("role", when(col("role") != "", col("step"))).over(
        message_window
    )
    # Drop superseded revisions before aggregating, so collected lists hold only the final text.
    latest_revisions = numbered_events.withColumns(
        {
            "latest": F.max("revision").over(message_window),
            "role": null_to_empty(first_role),
        }
    ).filter("revision = latest")
    return (
        latest_revisions.groupBy(*message_key, "role")
        .agg(
            array_join(_collect_ordered("step", col("text")), "").alias("text"),
            bool_or(kind == "delete").alias("deleted"),
        )
        .filter("NOT deleted")
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render rows from :func:`resolve_messages` into the output of :func:`format_conversations`."""
    role = col("role")
    header = concat(lit(template.start), template.escape(role), lit(template.separator))
    turns = messages.withColumn("text", template.escape(col("text"))).withColumn(
        "piece", concat(header, "text", lit(template.end))
    )
    conversation_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "message"
    )
    running_window = conversation_window.rowsBetween(Window.unboundedPreceding, 0)
    length = octet_length("text")
    start = (
        F.sum(octet_length("piece")).over(running_window)
        - len(template.end.encode())
        - length
    )
    span = struct(start.cast("int").alias("start"), length.alias("length"))
    turns_with_spans = turns.withColumns(
        {
            "place": row_number().over(conversation_window),
            "span": when(role.isin(*template.trained_roles), span),
        }
    )
    return turns_with_spans.groupBy("conv_id").agg(
        array_join(_collect_ordered("place", col("piece")), "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_mask"),
    )


def extract_masked_spans(formatted: Column, loss_mask: Column) -> Column:
    """Extract the substrings covered by a conversation's loss mask, without unescaping them."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: substring(text_bytes, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return let(formatted.cast("binary"), extract_spans)


def _collect_ordered(order_col: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]
