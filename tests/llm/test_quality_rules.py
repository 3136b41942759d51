"""Test text profile counts, quality rule verdicts and cascade ordering."""

import random
from collections import Counter

import numpy as np

from curvewatch.llm.quality_rules import (
    STANDARD_RULES,
    QualityRule,
    apply_quality_rules,
    filter_by_quality_rules,
    order_by_rejections_per_cost,
    plan_cascade,
    run_cascade,
)
from curvewatch.llm.text_profile import TextProfile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_profile_counts_match_reference():
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "é#\n", "a\n", " \n"], [9, 1, 2, 1], k=length))
        for length in range(200)
    ]
    for text in [*EDGE_CASE_TEXTS, *random_texts]:
        profile = TextProfile((text or "").encode())
        assert tuple(
            getattr(profile, name) for name in COUNT_COLUMNS
        ) == reference_counts(text)


def test_each_rule_rejects_its_target_defect(spark):
    # Each text is deliberately corrupted in one way.
    words = split_words(generate_prose(1))
    texts_by_rule = {
        None: generate_prose(1, 20),
        "too_short": generate_prose(1, 19),
        "repeated_passages": " ".join(words + words[:30]),
        "repeated_lines": generate_prose(1) + "\nok" * 20,
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "shouting": generate_prose(1).upper(),
        "word_length": " ".join(word * 5 for word in words),
    }
    docs = documents(spark, list(enumerate(texts_by_rule.values())))
    assert [
        row[0]
        for row in docs.select(run_cascade(STANDARD_RULES)["rejected_by"]).collect()
    ] == list(texts_by_rule)


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        QualityRule("empty", lambda profile: profile.n_words == 0),
        QualityRule("divides", lambda profile: 1 / profile.n_words > 1),
    ]
    verdicts = documents(spark, [(1, None), (2, "a")]).select(run_cascade(cascade))
    assert [row[0] for row in verdicts.collect()] == [(False, "empty"), (True, None)]


def test_orders_rules_by_marginal_rejections_per_cost():
    verdicts = np.array(
        [[1, 1, 0, 0], [1, 1, 0, 0], [1, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 0]], bool
    )
    # Rule 0 ranks second in isolation, but every row it rejects is already rejected by rule 1.
    assert order_by_rejections_per_cost(verdicts, np.tile([3, 2, 9, 1], (5, 1))) == [
        1,
        2,
        3,
        0,
    ]


def test_plan_cascade_measures_cost_and_selectivity(spark):
    rules = [
        QualityRule("never", lambda profile: False),
        QualityRule(
            "slow", lambda profile: sum(range(100_000)) > 0 and profile.n_words % 2 == 0
        ),
        QualityRule("quick", lambda profile: profile.n_words % 4 == 0),
    ]
    docs = documents(spark, [(doc_id, "w " * doc_id) for doc_id in range(400)])
    assert [rule.name for rule in plan_cascade(docs, rules, sample_size=100)] == [
        "quick",
        "slow",
        "never",
    ]


def test_edge_case_verdicts_match_evaluating_all_rules(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()), "kept")
    verdicts = apply_quality_rules(docs, report=COUNT_COLUMNS).collect()
    assert len(verdicts) == docs.count()
    for row in verdicts:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        assert row.kept != any(
            rule.rejects(TextProfile((row.text or "").encode()))
            for rule in STANDARD_RULES
        )
    accepted_texts = {row.text for row in verdicts if row.kept}
    assert Counter(filter_by_quality_rules(docs).collect()) == Counter(
        row for row in docs.collect() if row.text in accepted_texts
    )
    assert apply_quality_rules(documents(spark, [])).collect() == []
