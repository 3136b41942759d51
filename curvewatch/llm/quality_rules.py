"""Filter out low-quality texts with a rule cascade that short-circuits on the first rejection.

Each rule is profiled on a sample to measure its cost and which texts it rejects. Rules are then ordered by
rejections per unit of time. The order affects runtime and which rule is reported, but never the verdict.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from curvewatch.llm.batches import map_texts
from curvewatch.llm.columns import with_struct_fields
from curvewatch.llm.text_profile import TextProfile
from curvewatch.sources.schemas import schema_of


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextProfile], bool]


MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

STANDARD_RULES = (
    QualityRule("too_short", lambda profile: profile.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda profile: 100 * profile.n_repeat_words
        > MAX_REPEATED_PERCENT * profile.n_words,
    ),
    QualityRule(
        "repeated_lines",
        lambda profile: 100 * profile.n_dup_lines > 50 * profile.n_lines,
    ),
    QualityRule(
        "stuttering", lambda profile: 100 * profile.n_stutters > 30 * profile.n_words
    ),
    QualityRule(
        "symbols", lambda profile: 100 * profile.n_symbols > 25 * profile.n_words
    ),
    QualityRule(
        "shouting", lambda profile: 100 * profile.n_capitals > 50 * profile.word_chars
    ),
    QualityRule(
        "word_length",
        lambda profile: not 2 * profile.n_words
        <= profile.word_chars
        <= 15 * profile.n_words,
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    text: str = "text",
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the cascade to reject the text (null if none).

    ``report`` lists ``TextProfile`` counts to add for both kept and rejected texts. The standard rules reject
    empty or null texts as too short. Duplicate rows are evaluated independently, empty input yields empty
    output, and existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, run_cascade(plan_cascade(docs, rules, text, sample_size), text, report)
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    text: str = "text",
    sample_size: int = 1_000,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return docs.filter(
        run_cascade(plan_cascade(docs, rules, text, sample_size), text)["kept"]
    )


def run_cascade(
    cascade: Sequence[QualityRule], text: str = "text", report: Sequence[str] = ()
) -> Column:
    """Evaluate the rules in order and return a struct of the ``report`` counts, ``kept`` and ``rejected_by``."""

    def evaluate_rules(data: bytes) -> tuple:
        profile = TextProfile(data)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(profile)), None
        )
        return (
            *(getattr(profile, metric) for metric in report),
            rejected_by is None,
            rejected_by,
        )

    result_schema = schema_of(
        **dict.fromkeys(report, LongType()),
        kept=BooleanType(),
        rejected_by=StringType(),
    )
    return map_texts(evaluate_rules, text, result_schema)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    text: str = "text",
    sample_size: int = 1_000,
) -> list[QualityRule]:
    """Order the rules by benchmarking each in isolation on a random sample of about ``sample_size`` texts."""

    def benchmark_rules(data: bytes) -> tuple:
        rejections, costs = [], []
        for rule in rules:
            start_ns = time.thread_time_ns()
            rejections.append(bool(rule.rejects(TextProfile(data))))
            costs.append(time.thread_time_ns() - start_ns)
        return rejections, costs

    sample = docs.select(text).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    benchmark_col = map_texts(
        benchmark_rules,
        text,
        schema_of(verdicts=ArrayType(BooleanType()), costs=ArrayType(LongType())),
    )
    results = sample.select(benchmark_col.alias("trial")).select("trial.*").collect()
    if not results:
        return list(rules)
    rejections, costs = map(np.array, zip(*results))
    return [rules[index] for index in order_by_rejections_per_cost(rejections, costs)]


def order_by_rejections_per_cost(
    rejections: np.ndarray, costs: np.ndarray
) -> list[int]:
    """Greedily order rules (columns) by rejections per unit cost over the texts (rows) not yet rejected.

    A rule made redundant by an earlier one therefore moves to the end. Ties are broken by lower cost.
    """
    remaining_rules = np.argsort(costs.sum(axis=0), kind="stable").tolist()
    order = []
    while remaining_rules:
        rejections_per_cost = rejections.sum(axis=0) / np.maximum(costs.sum(axis=0), 1)
        order.append(
            remaining_rules.pop(np.argmax(rejections_per_cost[remaining_rules]))
        )
        passed = ~rejections[:, order[-1]]
        rejections = rejections[passed]
        costs = costs[passed]
    return order
