"""Render conversations as training text with a loss mask, and parse them back into turns."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split_part,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.columns import evaluate_once, prefix_scan
from tillhouse.llm.spans import span, extract_span_texts


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of these three markers and of the ``reserved`` markers of
    other templates, as in ``<\/s>``. A marker's first character must not occur again within it.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        for marker in self._markers():
            if len(marker) < 2 or "\\" in marker or marker[0] in marker[1:]:
                raise ValueError(f"{marker!r} cannot be escaped reversibly")

    def escape(self, text: Column) -> Column:
        marker_start_pattern = "|".join(
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self._markers()
        )
        return regexp_replace(text, rf"\\|{marker_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) turns as ``text`` and the ``loss_spans`` to train on."""

        def format_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.role_end)
            )
            body = self.escape(turn["text"])
            is_trained = turn["role"] == self.trained_role
            return struct(
                header.alias("head"), body.alias("body"), is_trained.alias("trained")
            )

        def render_turn(turn: Column) -> Column:
            return concat(turn["head"], turn["body"], lit(self.turn_end))

        def get_loss_span(turn: Column, end_offset: Column) -> Column:
            body_end = end_offset - len(self.turn_end)
            return when(
                turn["trained"], span(body_end - length(turn["body"]), body_end)
            )

        def assemble_conversation(formatted_turns: Column) -> Column:
            end_offsets = prefix_scan(
                transform(formatted_turns, lambda turn: length(render_turn(turn))),
                operator.add,
            )
            return struct(
                array_join(transform(formatted_turns, render_turn), "").alias("text"),
                array_compact(
                    zip_with(formatted_turns, end_offsets, get_loss_span)
                ).alias("loss_spans"),
            )

        return evaluate_once(transform(turns, format_turn), assemble_conversation)

    def parse(self, text: Column) -> Column:
        """Parse text produced by ``render`` back into an array of (role, text) turns."""

        def parse_turn(turn_text: Column) -> Column:
            role, body = (
                self.unescape(split_part(turn_text, lit(self.role_end), lit(part_num)))
                for part_num in (1, 2)
            )
            return struct(role.alias("role"), body.alias("text"))

        turn_pattern = (
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        )
        return transform(regexp_extract_all(text, lit(turn_pattern), 1), parse_turn)

    def trained_texts(self, text: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return transform(
            extract_span_texts(text, loss_spans),
            lambda span_text: self.unescape(span_text),
        )

    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved
