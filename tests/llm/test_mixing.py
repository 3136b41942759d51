"""Tests for token budget allocation against hand-computed values, and for sampling documents to fill the budgets."""

import struct
from collections import Counter, defaultdict
from functools import reduce
from operator import or_

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from curvewatch.llm import mixing, queries
from curvewatch.llm.columns import count_words
from curvewatch.llm.mixing import MixtureLevel, Mixture, allocate_budget, mix_sources
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)

LEVELS = [MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}), MixtureLevel("source")]


def reference_rank(doc_id: int, text: str, epoch: int, seed: int) -> int:
    def hash_values(*values: bytes) -> int:
        return reduce(lambda acc, value: xxhash.xxh64_intdigest(value, acc), values, 42)

    doc_hash = hash_values(struct.pack("<q", doc_id), text.encode())
    return hash_values(
        struct.pack("<i", seed), struct.pack("<q", epoch), struct.pack("<Q", doc_hash)
    )


def reference_budgets(
    supply: dict[tuple, int],
    levels: list[MixtureLevel],
    budget: float,
    max_epochs: float,
    depth: int = 0,
) -> dict:
    """Allocate the budget by weight, capping each child at its capacity and redistributing the remainder."""
    if depth == len(levels):
        return dict.fromkeys(supply, int(budget + 0.5))
    children = defaultdict(dict)
    for path, tokens in supply.items():
        children[path[depth]][path] = tokens
    weights = {
        name: levels[depth].weights.get(name, levels[depth].default)
        for name in children
    }
    allocations, capacity = {}, {
        name: max_epochs * sum(child_supply.values())
        for name, child_supply in children.items()
    }
    while weights:
        proposed = {
            name: (budget - sum(allocations.values())) * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocations |= {
            name: capacity[name] for name in proposed if capacity[name] < proposed[name]
        } or proposed
        weights = {
            name: weight for name, weight in weights.items() if name not in allocations
        }
    return reduce(
        or_,
        [
            reference_budgets(
                child_supply, levels, allocations[name], max_epochs, depth + 1
            )
            for name, child_supply in children.items()
        ],
    )


@pytest.mark.parametrize(
    "budget, expected",
    [
        (120, {"web/en/a": 15, "web/en/b": 30, "web/de/a": 15, "books/en/c": 60}),
        # Source b's shortfall of 30 is reallocated to its sibling. Other nodes are unaffected.
        (280, {"web/en/a": 65, "web/en/b": 40, "web/de/a": 35, "books/en/c": 140}),
        # The web/en shortfall of 60 is reallocated to web/de, not to books.
        (800, {"web/en/a": 200, "web/en/b": 40, "web/de/a": 160, "books/en/c": 400}),
        (
            2_000,
            {"web/en/a": 200, "web/en/b": 40, "web/de/a": 400, "books/en/c": 1_360},
        ),
        (
            9_999,
            {"web/en/a": 200, "web/en/b": 40, "web/de/a": 400, "books/en/c": 2_000},
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, expected):
    supply = {
        "web/en/a": 100,
        "web/en/b": 20,
        "web/de/a": 200,
        "web/xx/a": 999,
        "books/en/c": 1_000,
    }
    leaves_df = spark.createDataFrame(
        [(path.split("/"), n) for path, n in supply.items()], ["path", "supply"]
    )
    levels = [MixtureLevel("domain"), LEVELS[0], MixtureLevel("source", {"b": 2})]
    allocated_df = allocate_budget(leaves_df.coalesce(1), levels, budget, max_epochs=2)
    assert {
        "/".join(row.path): row.budget for row in allocated_df.collect()
    } == expected


def test_each_leaf_samples_full_epochs_then_prefix_closest_to_budget(spark):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "'' AS text", "id div 100 AS source", "1 + id % 100 AS n"
    )
    mixed_df = mix_sources(
        docs_df, [MixtureLevel("source")], col("n"), budget=30 * (5_050 + 1_234), seed=5
    )
    expected = [(doc_id, 0) for doc_id in range(3_000)]
    totals = Counter()
    for row in sorted(
        docs_df.collect(),
        key=lambda row: reference_rank(row.doc_id, row.text, epoch=1, seed=5),
    ):
        totals[row.source] += row.n
        if totals[row.source] - row.n / 2 <= 1_234:
            expected.append((row.doc_id, 1))
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_standard_mixture_matches_reference(spark, sample_dir):
    docs_by_path = defaultdict(list)
    levels = queries.standard_levels()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        if n_words := len(split_words(row["text"])):
            path = (
                "crawl" if row["source"] in queries.CRAWL_SOURCES else "curated",
                row["lang"],
                row["source"],
            )
            docs_by_path[path].append((row["doc_id"], row["text"], n_words))
    supply = {path: sum(doc[2] for doc in docs) for path, docs in docs_by_path.items()}
    expected = []
    targets, budgets = (
        reference_budgets(supply, levels, sum(supply.values()), max_epochs)
        for max_epochs in (float("inf"), 2)
    )
    for path, docs in docs_by_path.items():
        candidates = [
            (epoch, reference_rank(doc_id, text, epoch, 0), doc_id, n)
            for epoch in (0, 1)
            for doc_id, text, n in docs
        ]
        samples, total = [], 0
        for epoch, _, doc_id, n_words in sorted(candidates):
            if total + n_words / 2 > budgets[path]:
                break
            samples.append((doc_id, *path, epoch, n_words))
            total += n_words
        expected += [
            (*sample, targets[path], budgets[path], total) for sample in samples
        ]
    assert (
        sorted(queries.mixed_documents(spark, sample_dir).collect()) == sorted(expected)
        and targets != budgets
    )


@pytest.mark.parametrize(("budget", "copies_per_task"), [(800, 100_000), (2_801, 100)])
def test_duplicate_rows_fill_budget_to_within_one_document(
    spark, monkeypatch, budget, copies_per_task
):
    monkeypatch.setattr(mixing, "_COPIES_PER_TASK", copies_per_task)
    rows = [(0, "two words", "en", "copies")] * 1_000 + [
        (n, "two words", "en", "distinct") for n in range(1_000)
    ]
    mixture = Mixture(
        add_conflicting_columns(documents(spark, rows)),
        LEVELS,
        count_words("text"),
        2 * budget,
    )
    n_samples = (budget + 1) // 2
    expected = Counter(
        (source, i // 1_000)
        for source in ("copies", "distinct")
        for i in range(n_samples)
    )
    assert (
        Counter((row.source, row.epoch) for row in mixture.rows().collect()) == expected
    )
    assert [row[1:] for row in mixture.report().collect()] == [
        (2_000, budget, budget, 2 * n_samples)
    ] * 2


def test_mixture_matches_weights_and_is_deterministic_per_seed(spark, monkeypatch):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 7) AS text",
        "if(id % 3 = 0, 'en', 'de') AS lang",
        "id % 2 AS source",
    )

    def sample_mixture(df, seed):
        return sorted(
            mix_sources(
                df, LEVELS, count_words("text"), budget=8_000, seed=seed
            ).collect()
        )

    mixed_rows = sample_mixture(docs_df, 1)
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.lang, row.source] += len(split_words(row.text))
    assert word_counts == pytest.approx(
        {("en", 0): 3_000, ("en", 1): 3_000, ("de", 0): 1_000, ("de", 1): 1_000},
        abs=3.5,
    )
    assert mixed_rows != sample_mixture(docs_df, 2)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "HOT_SHARE", 0.25)
    assert mixed_rows == sample_mixture(docs_df.repartition(11), 1)


def test_single_full_epoch_returns_all_non_blank_documents(spark):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    mixed_df = mix_sources(
        docs_df.withColumn("epoch", lit(9)), LEVELS, count_words("text"), max_epochs=1
    )
    assert Counter(mixed_df.collect()) == Counter(
        (*row, 0) for row in docs_df.collect() if split_words(row.text)
    )


@pytest.mark.parametrize("rows, budget", [([], None), ([(1, "a b")], 0)])
def test_empty_input_or_zero_budget_returns_no_rows(spark, rows, budget):
    assert (
        mix_sources(
            documents(spark, rows), LEVELS, count_words("text"), budget
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "max_epochs, scarce_budget", [(2, 20), (1e30, 50), (float("inf"), 50)]
)
def test_plan_reports_missed_targets(spark, caplog, max_epochs, scarce_budget):
    docs_df = documents(
        spark,
        [(n, "word " * 10, "en" if n else "de", "src0") for n in range(10)]
        + [(10, None, "fr")],
    )
    mixture_args = (
        add_conflicting_columns(docs_df, "supply"),
        [MixtureLevel("lang"), MixtureLevel("source")],
        count_words("text"),
        None,
        max_epochs,
    )
    assert sorted(mixing.plan_mixture(*mixture_args).collect()) == [
        (["de", "src0"], 10, 50, scarce_budget, scarce_budget / 10),
        (["en", "src0"], 90, 50, 100 - scarce_budget, (100 - scarce_budget) / 90),
    ]
    assert (
        mix_sources(*mixture_args).filter("lang = 'de'").count() == scarce_budget / 10
    )
    assert ("30.0% of the tokens cannot be had" in caplog.text) == (scarce_budget == 20)


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
