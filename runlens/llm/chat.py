"""Convert a chat event log to training text with a loss mask, using only built-in expressions.

The log has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text`` columns. ``seq`` orders
the events of a conversation, and ``turn`` is the position of the message an event applies to.

==============  ================================================================================
``message``     Starts the message with ``text``.
``delta``       Appends streamed ``text``.
``edit``        Replaces the message's text.
``regenerate``  Restarts the message and discards later turns that started before this event.
==============  ================================================================================

A typical conversation needs one shuffle for all steps. A conversation too large for one task is
partitioned by turn and output in parts, so no aggregation buffers more than a part or a message.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.timeline import RunningMax, RunningSum, Timeline, row_number

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Backslashes and markers in roles and texts, and newlines in roles, are escaped as a backslash
    and a digit. Any marker in the output is therefore guaranteed to come from the template.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.opening, self.closing
        if not all(re.fullmatch(r"[^\\\n0-9][^\\\n]*", marker) for marker in markers):
            raise ValueError(
                "a marker has no backslash or line feed, and starts with no digit"
            )
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        has_overlap = any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        )
        if has_overlap or self.opening in self.closing or self.closing in self.opening:
            raise ValueError("markers must not be able to overlap")

    def header(self, role: Column) -> Column:
        """Return the turn header: the opening marker, the escaped role and a newline."""
        return F.concat(F.lit(self.opening), self.escape(role, "\n"), F.lit("\n"))

    def escape(self, text: Column, *extra_controls: str) -> Column:
        """Escape backslashes, markers and any ``extra_controls`` in the text."""
        for code, control in enumerate(
            (_ESCAPE, self.opening, self.closing, *extra_controls)
        ):
            text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        for code, control in reversed(
            list(enumerate((_ESCAPE, self.opening, self.closing, "\n")))
        ):
            text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            header, body = (F.get(F.split(turn, "\n", 2), index) for index in (0, 1))
            role = F.substr(header, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        turns = F.split(formatted, f"\\Q{self.closing}\\E\n")
        return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        span_texts = F.transform(
            spans, lambda span: formatted.substr(span.start + 1, span.length)
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_conversations(
    events: DataFrame, template: ChatTemplate | None = None, part_chars: int = 1 << 17
) -> DataFrame:
    """Merge each conversation's events into its final messages and render them with the template.

    Returns ``conv_id``, ``part``, the formatted ``text`` and ``loss_spans``, which holds the
    zero-based ``start`` and the ``length``, in code points, of each message from a trained role.
    Turns are bucketed into parts of ``part_chars`` by start offset, so most conversations only have
    part 0. Concatenating the parts in order gives the full conversation. Messages are never split.

    Identical events are deduplicated. Ties on ``seq`` sort deltas last, then by kind, text and
    role. A null ``seq`` or ``turn`` sorts first, and a null ``conv_id`` is treated as a regular
    conversation. Null text is treated as empty. A message takes its last non-null role, defaulting
    to an empty string. Events with an unknown or null kind are ignored, as are extra columns.
    Empty input returns no rows.
    """
    template = template or ChatTemplate()
    events = events.filter(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE)).select(
        "conv_id",
        "seq",
        "turn",
        "kind",
        F.col("role").cast("string"),
        _null_to_empty("text"),
    )

    def format_events(df: DataFrame, timeline: Timeline) -> DataFrame:
        return _render_conversations(
            _drop_superseded_messages(_merge_message_deltas(df), timeline),
            timeline,
            template,
            part_chars,
        )

    return Timeline.of(events, ["conv_id"], ["turn"]).apply(events, format_events)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Every row becomes a separate message, including duplicates. Messages are numbered from 1 in
    ``turn`` order, nulls last, with ties broken by role and text.
    """
    normalized = turns.select(
        "conv_id",
        F.isnull("turn").alias("unplaced"),
        "turn",
        _null_to_empty("role"),
        _null_to_empty("text"),
    )
    timeline = Timeline.of(
        normalized, ["conv_id"], ["unplaced", "turn", "role", "text"]
    )
    return timeline.scan(normalized, seq=row_number()).select(
        "conv_id",
        "seq",
        F.col("seq").alias("turn"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def summarize_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted conversations and compute digests to validate them against their source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over all roles and texts, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (over the loss spans), and ``formatted_chars``.
    Parts are parsed before the shuffle. Partial SHA-256 digests cannot be merged, so unlike
    formatting, this check requires each conversation to fit in one row.
    """
    template = template or ChatTemplate()
    turns = F.transform(
        template.parse(F.col("text")),
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    parsed = formatted.select(
        "conv_id",
        "part",
        turns.alias("turns"),
        template.masked_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "turns", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _merge_message_deltas(events: DataFrame) -> DataFrame:
    """Build each message from its latest non-delta event and the deltas that follow it.

    Superseded versions are filtered out before they reach ``collect_list``.
    """
    kind = F.col("kind")
    sort_key = F.struct(
        "seq", (kind == DELTA).alias("is_delta"), "kind", "text", "role"
    )
    last_reset = F.max(F.when(kind != DELTA, sort_key)).over(
        Window.partitionBy("conv_id", "turn")
    )
    current_events = F.sort_array(F.collect_list(F.when(F.col("is_current"), sort_key)))
    return (
        events.distinct()
        .withColumn("is_current", F.coalesce(sort_key >= last_reset, F.lit(True)))
        .groupBy("conv_id", "turn")
        .agg(
            F.max(F.when(F.col("role").isNotNull(), sort_key))["role"].alias("role"),
            F.array_join(current_events["text"], "").alias("text"),
            F.coalesce(
                F.max(F.when(kind.isin(MESSAGE, REGENERATE), F.col("seq"))),
                F.min("seq"),
            ).alias("begun"),
            F.max(F.when(kind == REGENERATE, F.col("seq"))).alias("regenerated"),
        )
    )


def _drop_superseded_messages(messages: DataFrame, timeline: Timeline) -> DataFrame:
    """Drop messages that started before an earlier turn was regenerated."""
    with_cutoff = timeline.scan(
        messages, cut=RunningMax(F.col("regenerated"), inclusive=False)
    )
    return with_cutoff.filter(F.col("cut").isNull() | (F.col("begun") >= F.col("cut")))


def _render_conversations(
    messages: DataFrame, timeline: Timeline, template: ChatTemplate, part_chars: int
) -> DataFrame:
    escaped = messages.select(
        "conv_id",
        "turn",
        template.header(_null_to_empty("role")).alias("header"),
        template.escape(F.col("text")).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("is_trained"),
    )
    footer = f"{template.closing}\n"
    turn_chars = F.length("header") + F.length("body") + len(footer)
    start = F.col("end") - turn_chars
    turn = F.struct(
        start.alias("start"),
        (start + F.length("header")).alias("body_start"),
        F.length("body").alias("body_chars"),
        "is_trained",
        F.concat("header", "body", F.lit(footer)).alias("text"),
    )
    parts = (
        timeline.scan(escaped, end=RunningSum(turn_chars))
        .groupBy("conv_id", F.floor(start / part_chars).alias("part"))
        .agg(
            F.min(start).alias("start"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
    )
    spans = F.transform(
        F.filter("turns", lambda turn: turn.is_trained),
        lambda turn: F.struct(
            (turn.body_start - F.col("start")).cast("int").alias("start"),
            turn.body_chars.alias("length"),
        ),
    )
    text = F.array_join("turns.text", "")
    return parts.select(
        "conv_id", "part", text.alias("text"), spans.alias("loss_spans")
    )


def _null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
