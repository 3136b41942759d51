"""Test the rule join against brute-force evaluation of every rule on every row."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, inline, like, regexp_like, struct

from curvewatch.functions.patterns import extract_required_literals, wildcards_to_regex
from curvewatch.operators.rule_join import (
    join_rules,
    matching_patterns,
    pattern_candidates,
)
from curvewatch.plans.measures import watchlists
from curvewatch.session import temporary_settings
from tests.support import assert_same_rows, in_order, on, rows_of

ROWS = "code string, day date"
RULE_SCHEMA = "rule int, pattern string, start date, end date"
QUANTIFIERS = st.sampled_from(["", "", "", "?", "*", "+", "{0,2}", "{2}", "+?"])
PATTERNS = st.recursive(
    st.tuples(
        st.sampled_from([*"abc.", r"\.", "[ab]", "[^a]", r"\w"]), QUANTIFIERS
    ).map("".join),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner | st.just(""), min_size=2, max_size=3).map("|".join),
        st.tuples(st.sampled_from(["(", "(?:"]), inner, st.just(")"), QUANTIFIERS).map(
            "".join
        ),
        inner.map("(?!{})".format),
    ),
    max_leaves=7,
)
SHORT_TEXTS = [
    "".join(letters)
    for length in range(5)
    for letters in product("abc.", repeat=length)
]


def table(spark, rows, schema: str):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=re.findall(r"(\w+) \w+", schema)), schema
    )


@pytest.mark.parametrize(
    ("pattern", "branches"),
    [
        ("Mask|Face(mask)?", [["Mask"], ["Face"]]),
        (r"^Cap[0-9]+\.in+doors?$", [["Cap", ".in", "door"]]),
        ("(?i)(School|Campus)-.", [["School/Campus", "-"]]),
        ("Home|", [["Home"], [""]]),
        *[
            (unindexable_pattern, [[""]])
            for unindexable_pattern in ("[0-9]+", "(?x)a b", r"\x41BC")
        ],
    ],
)
def test_extracts_required_literals(pattern, branches):
    assert extract_required_literals(pattern) == [
        {frozenset(literals.split("/")) for literals in branch} for branch in branches
    ]


@settings(max_examples=400, deadline=None)
@given(PATTERNS)
def test_every_match_contains_required_literals_of_some_branch(pattern):
    branches = extract_required_literals(pattern)
    for text in filter(re.compile(pattern).search, SHORT_TEXTS):
        assert any(
            all(any(literal in text for literal in literals) for literals in branch)
            for branch in branches
        )


def test_indexed_pattern_matching_agrees_with_java_regex(spark):
    patterns = [
        r"\Qa|b\E",
        "[a-c&&[^b]]x",
        "[]a]]",
        "(?i)MASK",
        "(?iu)É",
        r"\p{Lu}{3}",
        r"a\tb",
        "",
        "😀+x",
        r"\x41",
    ]
    patterns += [
        "ab{0}c",
        "(?<n>ab)\\k<n>",
        "(?x) m a s k",
        "a}",
        r"\cIb",
        "(?s)a.b",
        "a(?i)B|C",
        "Stay.*Elderly",
    ]
    texts = [
        "",
        "a|b",
        "ax",
        "bx",
        "]]",
        "a]",
        "Facemask",
        "é",
        "ÄÖÜ",
        "a\tb",
        "😀😀x",
        "A",
        "ac",
        "abab",
        "a}",
        "a\nb",
    ]
    texts += ["StayHome" * 5_000 + "Elderly"]
    texts_df = table(spark, zip(texts), "text string")
    patterns_df = table(spark, zip(patterns), "pattern string")
    expected_df = table(
        spark, product(texts, patterns), "text string, pattern string"
    ).filter("regexp_like(text, pattern)")
    assert_same_rows(
        matching_patterns(texts_df, patterns_df, "text", "pattern"), expected_df
    )


def test_wildcards_to_regex_matches_sql_like(spark):
    pairs = product(
        ["Mask", "a.b", "axb", "a\nb", "[x]", ""],
        ["%ask%", "_ask", "a.b", "a_b", "[x]", "%", "", "M"],
    )
    df = table(spark, pairs, "text string, pattern string")
    matches_regex = regexp_like("text", wildcards_to_regex(col("pattern")))
    assert df.filter(matches_regex != like("text", "pattern")).isEmpty()


@pytest.mark.parametrize("rows_per_task", [1, 1_000])
def test_join_rules_matches_on_pattern_or_date_range(spark, rows_per_task):
    rows = [
        ("Masks", on("03-31")),
        ("Curfew", on("04-01")),
        ("Masks", on("04-20")),
        ("Curfew", on("04-21")),
    ]
    rows += [("Masks", None), ("Masks", None), (None, on("04-02")), (None, None)]
    rules = [
        (1, "ask", on("04-01"), on("04-20")),
        (2, None, on("04-21"), on("9999-12-31")),
    ]
    rules += [
        (3, "Nothing", on("04-20"), on("04-01")),
        (4, "Nothing", on("04-01"), None),
    ]
    matches_df = join_rules(
        table(spark, rows, ROWS),
        table(spark, rules, RULE_SCHEMA),
        "code",
        "day",
        rows_per_task=rows_per_task,
    )
    assert rows_of(matches_df.drop("pattern", "start", "end")) == [
        (None, on("04-02"), 1, False, True),
        ("Curfew", on("04-01"), 1, False, True),
        ("Curfew", on("04-21"), 2, False, True),
        *[("Masks", None, 1, True, False)] * 2,
        ("Masks", on("03-31"), 1, True, False),
        ("Masks", on("04-20"), 1, True, True),
    ]


def test_join_rules_handles_100k_rules_without_nested_loop_join(spark, capsys):
    rng = random.Random(0)
    measure_types = ["Closure", "Curfew", "Masks", "Cap"]
    rows = [
        (f"{rng.choice(measure_types)}{n}", on("1900-01-01", n))
        for n in rng.sample(range(10**5), 200)
    ]
    rules = []
    for rule_id in range(100_000):
        template = rng.choice(
            [
                "{kind}{n}",
                "^[A-Z][a-z]+{n}$",
                "(?i)(MASKS|cap){n}|Ban{n}x?",
                "{kind}.*{n}",
            ]
        )
        start = on("1900-01-01", rng.randrange(10**5))
        pattern = template.format(
            kind=rng.choice(measure_types), n=rng.randrange(10**5)
        )
        rules.append(
            (rule_id, pattern, start, on(str(start), rng.choice([-1, 0, 1, 7, 8, 100])))
        )
    measures_df = table(spark, rows, ROWS)
    rules_df = table(spark, rules, RULE_SCHEMA)
    all_pairs_df = rules_df.select(
        "*", inline(measures_df.agg(collect_list(struct("*"))).scalar())
    ).selectExpr(
        "code",
        "day",
        "rule",
        "regexp_like(code, pattern) AS by_name",
        "day BETWEEN start AND end AS by_date",
    )
    expected = Counter(in_order(all_pairs_df.filter("by_name OR by_date")))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = join_rules(measures_df, rules_df, "code", "day").drop(
            "pattern", "start", "end"
        )
        assert Counter(in_order(matches_df)) == expected
        matches_df.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)
    n_candidates = pattern_candidates(
        measures_df.select("code"), rules_df.select("pattern")
    ).count()
    assert (
        100 < sum(row[3] for row in expected)
        and n_candidates < len(rows) * len(rules) / 1_000
    )


def test_builtin_and_csv_watchlists_produce_same_matches(spark, datasets, tmp_path):
    start_dates = {
        "Facemask": "2020-05-01",
        "StayHome": "2020-07-27",
        "GymClosure": "2020-04-20",
        "Curfew": "2020-04-21",
    }
    measures = [("A", code, start, None) for code, start in start_dates.items()] + [
        ("B", "Cap50", "01/08/2020", None)
    ] * 2
    input_dir = datasets(response_measures=measures)
    lines = [",".join(field or "" for field in rule) for rule in watchlists.WATCHLIST]
    (tmp_path / "watch_rules.csv").write_text(
        "\n".join(["rule,pattern,start,end", *lines])
    )
    for rules_dir in (None, str(tmp_path)):
        assert rows_of(
            watchlists.watchlisted_measures(spark, input_dir, rules_dir=rules_dir)
        ) == [
            ("A", "Facemask", on("05-01"), "masks", True, False),
            ("A", "GymClosure", on("04-20"), "closures", True, True),
            ("A", "StayHome", on("07-27"), "masks", False, True),
            *[("B", "Cap50", None, "gatherings", True, False)] * 2,
        ]
    counts = rows_of(watchlists.measure_watchlist_matches(spark, input_dir))
    assert counts == [
        ("closures", "A", 1, 1),
        ("gatherings", "B", 2, 2),
        ("masks", "A", 2, 1),
    ]


def test_rules_table_supports_wildcards_and_optional_date_range(spark, datasets):
    input_dir = datasets(
        response_measures=[
            ("A", code, None, None) for code in ("Facemask", "Masks", "Cap%")
        ]
    )
    rules = [("wild", "%_ask", "like"), ("plain", "p%", None)]
    rules_source = {
        "watch_rules": table(spark, rules, "rule string, pattern string, syntax string")
    }
    matches_df = watchlists.watchlisted_measures(
        spark, input_dir, rules_dir=rules_source
    )
    assert rows_of(matches_df.select("measure", "rule")) == [
        ("Cap%", "plain"),
        ("Facemask", "wild"),
    ]


def test_measures_like_notices(spark, datasets):
    input_dir = datasets(
        response_measures=[
            *[("A", "StayHomeElderly", "2020-04-04", None)] * 2,
            ("B", "stayhome", "2020-04-03", None),
            ("C", "Curfew", "2020-04-10", None),
        ],
        measure_notices=[
            (1, "Z", "StayHome", [on("04-12"), None, on("04-10")]),
            (2, "Z", "C.rfew", None),
        ],
    )
    assert rows_of(watchlists.measures_like_notices(spark, input_dir)) == [
        (1, 4, 3, 3, 2),
        (2, 0, 0, 0, 0),
    ]
