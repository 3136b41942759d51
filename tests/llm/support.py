"""Small test corpora. All texts, URLs and chat turns in this directory are synthetic."""

import random
import re

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that could collide with the operators' output or temporary columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "path",
        "count",
        "rank",
        "first",
        "root",
        "terms",
        "weight",
        "batch",
        "tokens",
        "a.b",
    ),
    *(
        "_record",
        "_identity",
        "_copy",
        "_leaf",
        "_epoch",
        "_serial",
        "_range",
        "_part",
        "_address",
        "_winner",
    ),
    *("_digest", "_n_slices", "_slice"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences with a mix of frequent and rare synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ter",
        "sun",
        "é",
        "bra",
        "on",
        "ist",
        "ul",
        "ve",
        "cho",
        "dan",
        "pri",
    ]
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = separator.startswith(".")
    return "".join(words).strip()


def generate_corrupted_text(seed: int) -> str:
    """Generate prose with one of three kinds of corruption, selected by the seed."""
    words = split_words(generate_prose(seed))
    return [
        " ".join(word + "#$*" for word in words),
        " ".join(word for word in words[:20] for _ in range(6)),
        " ".join(word.upper() + "!!" for word in words[:25] * 4),
    ][seed % 3]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "a\x1cb\x85c\xa0d e \x00 f",
    "İSTANBUL ÄÖÜ ẞ 😀😀 日本語 ﻿",
    "same line\nsame line\n\n \nsame line\r\n \n",
    "echo " * 50,
    "x" * 30_000,
    generate_prose(-1, 70_000),
)


def make_edge_case_documents() -> list[tuple]:
    """Return typical rows plus edge-case texts, nulls in every column, a duplicate row and a duplicate ID."""
    rows = [
        (index, generate_prose(index, 30 + 7 * index), "en", f"src{index % 3}", None)
        for index in range(20)
    ]
    rows += [
        (100 + index, text, None, None, len(text or ""))
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        rows[3],
        (4, generate_prose(-4), "de", "src1", 1),
        (None, generate_prose(-5), "en", None, 1),
        (None,) * 5,
    ]


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from full rows or ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)],
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
