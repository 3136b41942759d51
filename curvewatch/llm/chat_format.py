"""Render conversations as training text, with round-trip validation of the turns.

Text containing a template marker could terminate its own turn and inject another. Every turn is therefore
rendered, parsed and compared with its source, using progressively stricter escaping until the two match.
Text that needs no escaping is left unchanged.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from curvewatch.llm.columns import bind_once, null_to_empty


class Escaping(Enum):
    """Which characters to escape as numeric entities such as ``&#60;``, ordered from least to most strict."""

    NOTHING = auto()
    CONFLICTS = auto()
    EVERY_INITIAL = auto()


@dataclass(frozen=True)
class ChatTemplate:
    """A chat grammar: ``begin``, then each turn's text wrapped in the marker pair for its role in ``frames``.

    Any other role name is written between the first two markers of ``other``, and the third terminates its text.
    """

    begin: str
    frames: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(not marker or marker[0] in "&#;0123456789" for marker in self.markers):
            raise ValueError(
                "a marker must not be empty or start like part of a numeric entity"
            )
        prefixes = [
            self.begin,
            self.other[0],
            *(prefix for prefix, _ in self.frames.values()),
        ]
        if any(left.startswith(right) for left, right in permutations(prefixes, 2)):
            raise ValueError("no opening marker may start with another")
        if not set(self.trained_roles) <= set(self.frames):
            raise ValueError("every trained role needs a frame")

    @property
    def markers(self) -> list[str]:
        """All control strings used by the template."""
        return [
            self.begin,
            *(marker for frame in self.frames.values() for marker in frame),
            *self.other,
        ]

    def render(self, role: Column, text: Column, escaping: Escaping) -> Column:
        """Render one turn with its markers."""
        content, (role_prefix, text_prefix, text_suffix) = self._escape(
            text, escaping
        ), map(lit, self.other)
        rendered = concat(
            role_prefix, self._escape(role, escaping), text_prefix, content, text_suffix
        )
        for name, (prefix, suffix) in self.frames.items():
            rendered = when(
                role == name, concat(lit(prefix), content, lit(suffix))
            ).otherwise(rendered)
        return rendered

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into structs of ``role`` and ``text``, stopping at the first malformed turn.

        Content is matched up to the first marker without backtracking, so parsing takes linear time.
        """
        content_regex = f"(?:[^{re.escape(self._initials)}]++|(?!{_build_alternation_regex(self.markers)}).)*+"
        frame_regex = "|".join(
            content_regex.join(map(re.escape, frame))
            for frame in [*self.frames.values(), self.other]
        )
        turn_regex = rf"(?s)(?:\A{re.escape(self.begin)}|(?!\A)\G)({frame_regex})"
        return transform(
            regexp_extract_all(formatted, lit(turn_regex), 1), self._read_turn
        )

    def unescape(self, content: Column) -> Column:
        """Restore the original text from escaped content."""
        for char in self._initials + "&":
            content = replace(content, lit(_to_numeric_entity(char)), lit(char))
        return content

    @property
    def _initials(self) -> str:
        return "".join(sorted({marker[0] for marker in self.markers}))

    def _escape(self, text: Column, escaping: Escaping) -> Column:
        """Escape text. ``CONFLICTS`` affects only complete markers and text that would be parsed as an entity."""
        if escaping is Escaping.NOTHING:
            return text
        reserved_chars = "&" + self._initials
        for char in reserved_chars:
            conflicts = (
                [_to_numeric_entity(reserved) for reserved in reserved_chars]
                if char == "&"
                else self.markers
            )
            lookahead = (
                f"(?={_build_alternation_regex(conflicts)})"
                if escaping is Escaping.CONFLICTS
                else ""
            )
            text = regexp_replace(
                text, lookahead + re.escape(char), _to_numeric_entity(char)
            )
        return text

    def _read_turn(self, rendered: Column) -> Column:
        def strip_markers(prefix: str, suffix: str) -> Column:
            return substring(
                rendered, len(prefix) + 1, length(rendered) - len(prefix) - len(suffix)
            )

        role_prefix, text_prefix, text_suffix = self.other
        parts = split(
            strip_markers(role_prefix, text_suffix), re.escape(text_prefix), 2
        )
        turn = _build_turn_struct(self.unescape(parts[0]), self.unescape(parts[1]))
        for role, (prefix, suffix) in self.frames.items():
            known_role_turn = _build_turn_struct(
                lit(role), self.unescape(strip_markers(prefix, suffix))
            )
            turn = when(rendered.startswith(prefix), known_role_turn).otherwise(turn)
        return turn


INSTRUCT = ChatTemplate(
    begin="<s>",
    frames={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one formatted row per conversation.

    The result has ``conv_id``, the ``formatted`` text, the ``loss_spans`` (zero-based ``start`` and ``length``,
    in UTF-8 bytes) of the trained roles' content, and ``n_escaped``, the number of turns that needed escaping.
    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows become duplicate turns. A
    null role or text is treated as empty, rows with a null id form one conversation, and other columns are ignored.

    Turns are escaped within their input partitions and shuffled only for concatenation. Each conversation is one
    training example, so it must fit in a single row. With ``turns_per_part``, each range of that many turn numbers
    becomes a separate example, numbered in ``part``. The job fails if any output fails round-trip validation.
    """
    role = col("role")
    text = col("text")
    escaped = col("escaped")

    def can_round_trip(rendered: Column) -> Column:
        return template.parse(concat(lit(template.begin), rendered)) == array(
            _build_turn_struct(role, text)
        )

    def render_turn(source: Column, escaped: Column) -> Column:
        return coalesce(
            escaped, template.render(source["role"], source["text"], Escaping.NOTHING)
        )

    # Shuffle the rendered text only for turns that need escaping. All other turns are rendered after the shuffle.
    unescaped, *fallbacks = (
        template.render(role, text, escaping) for escaping in Escaping
    )
    least_escaped = coalesce(
        *[when(can_round_trip(fallback), fallback) for fallback in fallbacks]
    )
    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    df = df.withColumn("escaped", when(~can_round_trip(unescaped), least_escaped))
    group_keys = ["conv_id"]
    if turns_per_part:
        df = df.withColumn("part", floor(col("turn") / turns_per_part))
        group_keys = ["conv_id", "part"]

    running_window = (
        Window.partitionBy(group_keys)
        .orderBy(asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    size = octet_length(render_turn(_build_turn_struct(role, text), escaped))
    with_offsets = df.withColumn(
        "offset", _n_bytes(template.begin) + F.sum(size).over(running_window) - size
    )
    examples = with_offsets.groupBy(group_keys).agg(
        sort_array(
            collect_list(
                struct(
                    "offset", escaped, _build_turn_struct(role, text).alias("source")
                )
            )
        ).alias("turns"),
        sort_array(
            collect_list(_build_loss_span(template, role, col("offset"), size))
        ).alias("loss_spans"),
        count(escaped).alias("n_escaped"),
    )
    rendered_turns = transform(
        "turns", lambda turn: render_turn(turn["source"], turn["escaped"])
    )
    examples = examples.withColumn(
        "formatted", concat(lit(template.begin), array_join(rendered_turns, ""))
    )
    formatted = col("formatted")
    message = format_string(
        "conversation %s does not read back under this template", "conv_id"
    )
    validated = when(
        template.parse(formatted) == col("turns.source"), formatted
    ).otherwise(raise_error(message))
    return examples.select(
        *group_keys, validated.alias("formatted"), "loss_spans", "n_escaped"
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the training target: the unescaped content of the loss spans, concatenated without a separator."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return array_join(
        transform(
            bind_once(formatted.cast("binary"), extract_spans), template.unescape
        ),
        "",
    )


def _build_loss_span(
    template: ChatTemplate, role: Column, offset: Column, size: Column
) -> Column:
    span = lit(None)
    for name in template.trained_roles:
        prefix_len, suffix_len = map(_n_bytes, template.frames[name])
        content_span = struct(
            (offset + prefix_len).alias("start"),
            (size - prefix_len - suffix_len).alias("length"),
        )
        span = when(role == name, content_span).otherwise(span)
    return span.cast("struct<start: int, length: int>")


def _build_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _build_alternation_regex(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _to_numeric_entity(char: str) -> str:
    return f"&#{ord(char)};"


def _n_bytes(marker: str) -> int:
    return len(marker.encode())
