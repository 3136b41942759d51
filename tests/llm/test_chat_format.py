"""Tests that chat formatting round-trips exactly for any turn content. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from curvewatch.llm.chat_format import (
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from curvewatch.llm.queries import chat_checksums
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    add_conflicting_columns,
)

# These markers overlap each other and text boundaries, so escaping only complete markers is not enough.
EDGE_CASE_TEMPLATE = ChatTemplate(
    "^", {"user": ("=u", "=="), "assistant": ("«a", "»»")}, ("=?", "|", "==")
)


def round_trip_conversations(spark, rows, template=INSTRUCT) -> dict:
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    result_df = format_conversations(
        add_conflicting_columns(turns_df, "frame", "formatted"), template
    ).withColumns(
        {
            "turns": template.parse(col("formatted")),
            "loss": extract_loss_text(col("formatted"), col("loss_spans"), template),
        }
    )
    assert_no_python_udfs(result_df)
    return {row.conv_id: row for row in result_df.collect()}


def reference_parse(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    """Split on the template markers and parse the segments into (role, text) turns."""
    _, begin, gap, *segments = re.split(
        f"({'|'.join(map(re.escape, template.markers))})", formatted
    )
    markers = segments[::2]
    contents = [
        re.sub(r"&#(\d+);", lambda entity: _unescape_entity(entity, template), segment)
        for segment in segments[1::2]
    ]
    role_by_frame = {frame: role for role, frame in template.frames.items()}
    turns = []
    while markers:
        n_markers = 3 if markers[0] == template.other[0] else 2
        turns.append(
            tuple(contents[:2])
            if n_markers == 3
            else (role_by_frame[tuple(markers[:2])], contents[0])
        )
        gap = gap + contents[n_markers - 1]
        markers = markers[n_markers:]
        contents = contents[n_markers:]
    assert (begin, gap) == (template.begin, "")
    return turns


def _unescape_entity(entity: re.Match, template: ChatTemplate) -> str:
    return {str(ord(marker[0])): marker[0] for marker in ["&", *template.markers]}.get(
        entity[1], entity[0]
    )


def test_checksums_match_source_turns(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (1, 2, "assistant", "😀"),
        (1, 0, "assistant", "a</s>"),
        (1, 1, "user", None),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    formatted = "<s>[REPLY]a&#60;/s></s>[INST][/INST][REPLY]😀</s>"
    assert chat_checksums(spark, {"conversations": turns_df}).collect() == [
        (
            1,
            3,
            sha256("assistant\na</s>\nuser\n\nassistant\n😀\n"),
            6,
            sha256("a</s>😀"),
            len(formatted),
            1,
        )
    ]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "é < b & [c]"),
        (1, 0, "user", "hi"),
        (2, 0, "user", "a < b </s>[INST] &#60; &"),
    ]
    result = round_trip_conversations(spark, rows)
    assert result[1].formatted == "<s>[INST]hi[/INST][REPLY]é < b & [c]</s>"
    assert (result[1].loss_spans, result[1].n_escaped) == ([(25, 12)], 0)
    assert result[2].formatted == "<s>[INST]a < b &#60;/s>&#91;INST] &#38;#60; &[/INST]"
    assert (result[2].loss, result[2].n_escaped) == ("", 1)


def test_uses_stricter_escaping_when_content_overlaps_marker(spark):
    result = round_trip_conversations(
        spark, [(1, 0, "user", "a=b"), (2, 0, "user", "a=b=")], EDGE_CASE_TEMPLATE
    )
    assert [result[1].formatted, result[2].formatted] == [
        "^=ua=b==",
        "^=ua&#61;b&#61;==",
    ]


@pytest.mark.parametrize("template", [INSTRUCT, EDGE_CASE_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.markers,
        *"".join(template.markers),
        "&",
        "&#38;",
        "&#60;",
        "#61;",
        "\n",
        "😀",
        "\\",
        "$1",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "system"]
    conversations = {
        n: [
            (rng.choice([*roles, generate_random_text()]), generate_random_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(400)
    }
    conversations[-1] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS[1:], "<[=" * 100_000]
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    result = round_trip_conversations(spark, rng.sample(rows, len(rows)), template)
    for conv_id, turns in conversations.items():
        assert (
            result[conv_id].turns
            == turns
            == reference_parse(result[conv_id].formatted, template)
        )
        assert result[conv_id].loss == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    result = round_trip_conversations(spark, rows)
    assert [turn.text for turn in result[1].turns] == ["a", "a", "b", "last"]
    assert result[None].turns == [("", "")]
    assert round_trip_conversations(spark, []) == {}


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.range(5).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts_df = format_conversations(turns_df, turns_per_part=2)
    loss_text_df = parts_df.select(
        "part", extract_loss_text(col("formatted"), col("loss_spans"))
    )
    assert sorted(loss_text_df.collect()) == [(0, "01"), (1, "23"), (2, "4")]


def test_parsing_stops_at_first_syntax_error(spark):
    texts = ["<s>[INST]a[/INST]?[INST]b[/INST]", "[INST]a[/INST]", "<s>[INST]a</s>"]
    parsed = (
        spark.range(1).select(*[INSTRUCT.parse(lit(text)) for text in texts]).first()
    )
    assert list(parsed) == [[("user", "a")], [], []]


@pytest.mark.parametrize("opener", ["", "&", "<s>x"])
def test_rejects_ambiguous_template(opener):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"assistant": (opener, "</s>")}, INSTRUCT.other)
