"""Rebuild conversations from event logs and render them as training text with a loss mask.

The log schema is (conv_id, turn, message_id, seq, kind, role, text). ``turn`` orders messages in a
conversation, ``message_id`` identifies a message within a turn, and ``seq`` orders the events:

| ``kind``     | Effect on the message                                  |
| ------------ | ------------------------------------------------------ |
| `message`    | Creates the message with this text                     |
| `delta`      | Appends the text, as in a streamed response            |
| `edit`       | Replaces all previous text                             |
| `regenerate` | Discards the response so far and restarts it           |
| `delete`     | Deletes the message, unless a later event recreates it |
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from linkloom.functions.integers import trunc_div
from linkloom.operators.ordered import OrderedGroups
from linkloom.operators.skew import find_hot_keys
from linkloom.workspace import materialize

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_MESSAGE_KEYS = ["conv_id", "turn", "message_id"]
_TURN_ORDER_COLS = ["has_no_turn", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These delimiters and the ``reserved`` strings are control strings. To prevent turn injection,
    any occurrence in a role or text is escaped with a backslash after its first character. Already
    escaped occurrences get one more backslash, so escaping is reversible. Other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        forbidden = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "no control string may hold a backslash or a first character inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not occur in a rendered role or text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string by inserting a backslash after its first character."""
        return self._replace(text, self._heads(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return self._replace(text, rf"({self._heads()})\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text back into an array of (role, text)."""

        def parse_turn(fields: Column) -> Column:
            role = self.unescape(substr(fields[0], lit(len(self.turn_start) + 1)))
            return struct(role.alias("role"), self.unescape(fields[1]).alias("text"))

        turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        turn_fields = transform(
            turns, lambda turn: split(turn, re.escape(self.text_start), 2)
        )
        return transform(turn_fields, parse_turn)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the (start, length) ``spans`` of rendered text."""
        return transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )

    def _replace(self, text: Column, pattern: str, replacement: str) -> Column:
        """Most texts hold no first character of a control string, and are spared the pattern."""
        checks = (text.contains(char) for char in sorted({c[0] for c in self.controls}))
        replaced = regexp_replace(text, pattern, replacement)
        return when(reduce(operator.or_, checks), replaced).otherwise(text)

    def _heads(self) -> str:
        """A pattern for the first character of a control string, escaped or not."""
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )


def resolve_message_states(events: DataFrame) -> DataFrame:
    """Return the final state of each message in an event log as (conv_id, turn, role, text).

    Events are deduplicated, and those with an unknown or null kind are ignored. A null ``seq``
    sorts first; on equal ``seq``, deltas sort last and remaining ties are broken by text. A null
    text or role becomes an empty string, and each message takes its latest non-null role.
    Superseded events are filtered out with a window, so only a message's final text is collected.
    """
    event = struct(
        "seq", (col("kind") == "delta").alias("is_delta"), "text", "kind", "role"
    )
    valid_events = events.where(col("kind").isin("delta", *_RESET_EVENT_KINDS))
    keyed_events = valid_events.select(*_MESSAGE_KEYS, event.alias("step"))
    window = Window.partitionBy(*_MESSAGE_KEYS)
    annotated = keyed_events.withColumns(
        {
            "restart": F.max(when(~col("step.is_delta"), col("step"))).over(window),
            "role": expr(
                "max(IF(step.role IS NULL, NULL, (step.seq, step.role)))"
            ).over(window),
        }
    )
    active = annotated.where(
        "restart IS NULL OR (step >= restart AND restart.kind != 'delete')"
    )
    messages = active.groupBy(*_MESSAGE_KEYS, col("role.role")).agg(
        sort_array(collect_set("step")).alias("steps")
    )
    role = coalesce("role", lit(""))
    text = array_join("steps.text", "")
    return messages.select("conv_id", "turn", role.alias("role"), text.alias("text"))


def _order_conversations(events: DataFrame) -> OrderedGroups:
    """Resolve events into messages and order them within each conversation.

    All steps share a single shuffle by conversation. If a conversation is too large for one task,
    the log is shuffled by message instead, and that conversation is sorted in slices.
    """

    def resolve_messages(df: DataFrame) -> DataFrame:
        return resolve_message_states(df).withColumn("has_no_turn", isnull("turn"))

    if find_hot_keys(events, ["conv_id"]) is None:
        messages = resolve_messages(events.repartition("conv_id"))
        return OrderedGroups(messages, ["conv_id"], _TURN_ORDER_COLS, descending=False)
    return OrderedGroups.of(
        materialize(resolve_messages(events)), ["conv_id"], _TURN_ORDER_COLS
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 17,
) -> DataFrame:
    """Render the conversations in an event log as (conv_id, part, text, loss_spans).

    Each conversation is one row unless it exceeds ``part_chars``, in which case it is split at turn
    boundaries into rows with increasing ``part``. ``loss_spans`` holds the (start, length) of the
    trained roles' texts, in code points from the start of the row's ``text``.

    Messages are ordered by turn (nulls last), then by role and text. A null ``conv_id`` is treated
    as a regular conversation. Extra columns are ignored, and an empty log returns no rows.
    """
    ordered = _order_conversations(events)
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    header = concat(lit(template.turn_start), role, lit(template.text_start))
    turn_length = F.length(header) + F.length(text) + len(template.turn_end)
    turns = ordered.with_running_sum("end", turn_length).rows.select(
        "conv_id",
        "end",
        concat(header, text, lit(template.turn_end)).alias("rendered"),
        F.length(header).alias("head_chars"),
        col("role").isin(*template.trained_roles).alias("is_trained"),
    )
    turns = turns.withColumn("begin", col("end") - F.length("rendered"))
    turn = struct("begin", "end", "head_chars", "is_trained", "rendered")
    parts = turns.groupBy(
        "conv_id", trunc_div(col("begin"), part_chars).alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"), F.min("begin").alias("origin"))

    def to_loss_span(turn: Column) -> Column:
        start = turn["begin"] + turn["head_chars"]
        length = turn["end"] - len(template.turn_end) - start
        offset = start - col("origin")
        return struct(
            offset.cast("int").alias("start"), length.cast("int").alias("length")
        )

    spans = transform(F.filter("turns", lambda turn: turn["is_trained"]), to_loss_span)
    part_text = array_join("turns.rendered", "").alias("text")
    return parts.select("conv_id", "part", part_text, spans.alias("loss_spans"))
