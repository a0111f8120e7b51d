"""Chat formatting with round-trip validation, using only built-in Spark functions.

Each turn is rendered, parsed back and compared with its source. On a mismatch, it is rendered again with stronger
escaping until the two are identical. Safe text therefore stays verbatim, and no text can inject or terminate a
turn.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``begin``, followed by each turn's text wrapped in its role's delimiters from ``marks``.

    A role missing from ``marks`` is written between the first two delimiters of ``other``, and the third closes its
    text. Escaping uses HTML numeric entities: ``</s>`` in a text becomes ``&#60;/s>``.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")

    def __post_init__(self) -> None:
        openers = [
            self.begin,
            self.other[0],
            *(opener for opener, _ in self.marks.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("every role needs an opening mark of its own")
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "a mark must not be empty or begin with a character that escapes are made of"
            )
        if any(
            inner != outer and inner in outer
            for inner in self.controls
            for outer in self.controls
        ):
            raise ValueError("no mark may contain another")

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(mark for pair in self.marks.values() for mark in pair),
            }
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""
        content = f"(?:(?!{'|'.join(map(re.escape, self.controls))}).)*+"
        patterns = [
            content.join(map(re.escape, marks))
            for marks in (*self.marks.values(), self.other)
        ]
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(f"(?s){'|'.join(patterns)}"), 0),
            self._read_turn,
        )

    def unescape(self, text: Column) -> Column:
        return _replace_each(
            text,
            [(_entity(character), character) for character in reversed(self._reserved)],
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as ``head``, ``body`` and ``tail``, using the weakest escaping that round-trips."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))
        attempts = (self._render(role, text, escape) for escape in self._escapes())
        verified = (
            F.when(self.parse(F.concat(*parts)) == expected, F.struct(*parts))
            for parts in attempts
        )
        return F.coalesce(
            *verified,
            F.raise_error(F.lit("the template cannot render a turn unambiguously")),
        )

    @property
    def _reserved(self) -> list[str]:
        return [_ESCAPE, *sorted({control[0] for control in self.controls})]

    def _escapes(self) -> list[Callable[[Column], Column]]:
        """Return escape functions, weakest first: no escaping, whole control strings, all reserved characters."""
        controls = [
            (control, _entity(control[0]) + control[1:]) for control in self.controls
        ]
        characters = [(character, _entity(character)) for character in self._reserved]
        return [
            lambda text, pairs=pairs: _replace_each(text, pairs)
            for pairs in ([], controls, characters)
        ]

    def _render(
        self, role: Column, text: Column, escape: Callable[[Column], Column]
    ) -> list[Column]:
        head = F.concat(F.lit(self.other[0]), escape(role), F.lit(self.other[1]))
        tail = F.lit(self.other[2])
        for name, (opener, closer) in self.marks.items():
            head = F.when(role == name, opener).otherwise(head)
            tail = F.when(role == name, closer).otherwise(tail)
        return [head.alias("head"), escape(text).alias("body"), tail.alias("tail")]

    def _read_turn(self, turn: Column) -> Column:
        def strip_delimiters(opener: str, closer: str) -> Column:
            return F.substring(
                turn, len(opener) + 1, F.length(turn) - len(opener) - len(closer)
            )

        role_and_body = strip_delimiters(self.other[0], self.other[2])
        role = self.unescape(F.substring_index(role_and_body, self.other[1], 1))
        body = F.substring_index(role_and_body, self.other[1], -1)
        for name, (opener, closer) in self.marks.items():
            role = F.when(turn.startswith(opener), name).otherwise(role)
            body = F.when(
                turn.startswith(opener), strip_delimiters(opener, closer)
            ).otherwise(body)
        return F.struct(role.alias("role"), self.unescape(body).alias("text"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training text per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the ``start`` and exclusive ``end``, in UTF-8 bytes, of
    each text of ``trained_role``. Turns are escaped and validated before the shuffle. Each conversation is stored
    as a single value; if that could be too large, ``turns_per_part`` splits it by turn number into several rows,
    identified by a ``part`` column.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    keys = {"conv_id": F.col("conv_id")}
    if turns_per_part:
        keys["part"] = F.floor(F.col("turn") / turns_per_part)
    rendered = turns.select(
        *(key.alias(name) for name, key in keys.items()),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).select(
        *keys,
        "turn",
        "role",
        F.inline(F.array(template.render(F.col("role"), F.col("text")))),
    )

    window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", template.unescape(F.col("body"))
    )
    full_turn = F.concat("head", "body", "tail")
    turn_end = F.sum(F.octet_length(full_turn)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Repartition first so the unescaped tie-breaker text is computed after the shuffle and does not double its size.
    partitioned = rendered.repartition(*keys)
    with_offsets = partitioned.withColumn(
        "end", len(template.begin.encode()) + turn_end - F.octet_length("tail")
    )
    span = F.struct((F.col("end") - F.octet_length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", full_turn.alias("whole")))
    )
    return with_offsets.groupBy(*keys).agg(
        F.concat_ws("", F.lit(template.begin), sorted_turns["whole"]).alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations, adding their ``turns`` and the unescaped ``loss_text``.

    Rows are parsed independently, so duplicates are kept and empty input returns no rows. Null text yields null turns,
    and null spans select no text. Existing columns with these two names are replaced; all others pass through.
    """

    def extract_loss_text(raw: Column) -> Column:
        def decode_span(span: Column) -> Column:
            return template.unescape(
                F.substring(raw, span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )
            )

        return F.concat_ws("", F.transform("loss_spans", decode_span))

    # Bind the bytes to a lambda argument so they are copied out of the row once rather than once per span.
    loss_text = F.transform(
        F.array(F.col("formatted").cast("binary")), extract_loss_text
    )[0]
    return formatted.withColumns(
        {"turns": template.parse(F.col("formatted")), "loss_text": loss_text}
    )


def _entity(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )
