"""Rebuild conversations from event logs and render them as training text, using SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.frames import text_or_empty
from tallyway.llm.spans import bind, prefix_scan, span, text_within
from tallyway.operators.sequences import Sequences, split_hot_keys

# Events of these kinds overwrite the message's previous content.
REPLACING_KINDS = ("message", "edit", "regenerate", "delete")
PART_CHARS = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which each turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Delimiters and ``reserved`` tokens in the text are escaped by inserting a backslash after their first
    character. Already escaped tokens get one more backslash. All other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<SYS>",
        "</SYS>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        forbidden_chars = {"\\", *(control[:1] for control in self.controls)}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or forbidden_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped reversibly beside the other control strings"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that must be escaped in text."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _openings(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return F.regexp_replace(text, self._openings(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, rf"({self._openings()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (``role``, ``text``) structs."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        rendered_turns = F.filter(
            F.split(formatted, re.escape(self.turn_end)), lambda turn: turn != ""
        )
        return F.transform(
            rendered_turns,
            lambda turn: bind(F.split(turn, re.escape(self.text_start)), parse_turn),
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Unescape and concatenate the spans covered by the loss mask, with no separator."""
        return F.array_join(
            F.transform(text_within(formatted, loss_spans), self.unescape), ""
        )


DEFAULT_TEMPLATE = ChatTemplate()


def replay_events(
    events: DataFrame, in_order: Callable[..., Sequences] = Sequences.of
) -> DataFrame:
    """Replay an event log and return the final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Each event has a message key (``conv_id``, ``turn``, ``message_id``), a sequence number ``seq``, a
    ``role``, a ``text`` and a ``kind``. ``delta`` appends to the message text. ``message``, ``edit`` and
    ``regenerate`` overwrite it, and ``delete`` removes the message until one of those three follows. Other
    kinds are ignored. The latest non-null role is used.

    Events may arrive out of order, and redelivered events are deduplicated. Null ids are treated as regular
    key values, a null ``seq`` sorts first and null text is treated as empty. When events tie on ``seq``, deltas
    apply last, ordered by text. ``in_order`` sorts each message's events; by default it splits messages with
    very many events into slices.
    """
    message_keys = ["conv_id", "turn", "message_id"]
    valid_events = events.filter(
        F.col("kind").isin("delta", *REPLACING_KINDS)
    ).selectExpr(
        *message_keys,
        "seq",
        "kind = 'delta' AS appends",
        "kind",
        "coalesce(text, '') AS text",
        "role",
    )
    sort_cols = ["seq", "appends", "kind", "text", "role"]
    is_replacement = (~F.col("appends")).cast("int")
    newest_first = (
        in_order(valid_events, message_keys, [F.desc(name) for name in sort_cols])
        .with_previous(newer=F.struct(*sort_cols))
        .transform(
            lambda df: df.filter(~F.struct(*sort_cols).eqNullSafe(F.col("newer")))
        )
        .with_running_sum("replacements", is_replacement)
    )
    is_current = F.col("replacements") == is_replacement
    fragments = F.collect_list(
        F.when(is_current & (F.col("text") != ""), F.struct(*sort_cols))
    )
    messages = (
        newest_first.rows()
        .groupBy(*message_keys)
        .agg(
            F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
                "role"
            ].alias("role"),
            F.array_join(F.sort_array(fragments)["text"], "").alias("text"),
            F.bool_or(is_current & (F.col("kind") == "delete")).alias("deleted"),
        )
    )
    return messages.filter("NOT deleted").select("conv_id", "turn", "role", "text")


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    part_chars: int = PART_CHARS,
    in_order: Callable[..., Sequences] = Sequences.of,
) -> DataFrame:
    """Render messages (``conv_id``, ``turn``, ``role``, ``text``) as one row per conversation.

    The output columns are ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text and ``loss_spans``, the
    code point ranges of the ``trained_role`` texts. Conversations longer than ``part_chars`` are split at turn
    boundaries into rows with increasing ``part`` numbers, so no task collects a very long conversation.

    Every input row is a turn, including duplicates. Null turns sort last, ties are broken by role and text,
    a null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. ``in_order``
    sorts each conversation's turns; by default it splits conversations with very many turns into slices.
    """
    role = text_or_empty("role")
    turns = messages.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        template.escape(role).alias("role"),
        template.escape(text_or_empty("text")).alias("text"),
        (role == trained_role).alias("trained"),
    )
    delimiter_chars = len(template.turn_start + template.text_start + template.turn_end)
    sort_cols = ["unnumbered", "turn", "role", "text"]
    with_sizes = turns.withColumn(
        "size", F.length("role") + F.length("text") + delimiter_chars
    )
    with_offsets = (
        in_order(with_sizes, ["conv_id"], sort_cols)
        .with_running_sum("reached", "size")
        .rows()
    )
    parts = with_offsets.groupBy(
        "conv_id", F.expr(f"(reached - size) div {part_chars} AS part")
    ).agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols, "trained", "size"))).alias(
            "turns"
        )
    )

    def render_turn(turn: Column) -> Column:
        prefix, separator, suffix = map(F.lit, template.controls[:3])
        return F.concat(prefix, turn["role"], separator, turn["text"], suffix)

    def loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return F.when(turn["trained"], span(end - F.length(turn["text"]), end))

    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("formatted"),
        F.array_compact(
            F.zip_with("turns", prefix_scan(F.col("turns.size")), loss_span)
        ).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Rebuild messages with ``replay_events`` and render them with ``render_conversations``.

    Events are partitioned by conversation, so sorting, replay and rendering share a single shuffle. Only
    conversations with too many events for one task are partitioned by message first, then by slices of turns.
    """

    def replay_and_render(
        df: DataFrame, in_order: Callable[..., Sequences]
    ) -> DataFrame:
        return render_conversations(
            replay_events(df, in_order),
            template,
            part_chars=part_chars,
            in_order=in_order,
        )

    regular_df, hot_df = split_hot_keys(events, ["conv_id"])
    chats = replay_and_render(regular_df.repartition("conv_id"), Sequences.unsliced)
    return (
        chats
        if hot_df is None
        else chats.unionByName(
            replay_and_render(hot_df, partial(Sequences.of, sized_by=hot_df))
        )
    )


def audit_formatting(
    parts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse rendered conversations and hash their turns and loss-masked text for comparison with the source.

    Hashing requires a conversation's full text in a single value, which Spark limits to 2 GB.
    """

    def concat_parts(field: str) -> Column:
        return F.array_join(F.col("parts")[field], "")

    turns = template.parse(F.col("formatted"))
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = template.masked_text(F.col("formatted"), F.col("loss_spans"))
    parsed_df = parts.withColumns({"lines": lines, "learned": loss_text})
    texts = F.struct("part", F.array_join("lines", "").alias("transcript"), "learned")
    conversations = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("lines")).alias("n_turns"),
        F.sort_array(F.collect_list(texts)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(concat_parts("transcript"), 256).alias("turns_sha256"),
        F.length(concat_parts("learned")).cast("bigint").alias("loss_chars"),
        F.sha2(concat_parts("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
