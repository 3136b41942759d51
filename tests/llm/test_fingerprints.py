"""Tests that the signature collision rate matches the generalised Jaccard similarity."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, max_by, min_by

from curvewatch.llm.fingerprints import (
    signature_to_hex,
    estimate_similarity,
    compute_signatures,
    word_counts,
)
from curvewatch.llm.queries import document_fingerprints, compute_edit_similarity
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

WEIGHT_PAIRS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [4]),
    ([0.1, 0.5], [0.3, 0.45]),
    ([900, 2, 30], [600, 0, 70.5]),
    ([1, 0], [0, 1]),
    ([2.5, 7], [2.5, 7]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    n_trials, n_samples = 500, 32
    rows = [
        (
            pair,
            trial,
            side,
            [
                (f"{trial}/{index}", float(weight))
                for index, weight in enumerate(weights)
            ],
        )
        for pair, sides in enumerate(WEIGHT_PAIRS)
        for trial in range(n_trials)
        for side, weights in enumerate(sides)
    ]
    weighted_sets_df = spark.createDataFrame(
        rows,
        "pair int, trial int, side int, terms array<struct<term string, weight double>>",
    )
    signatures_df = compute_signatures(
        weighted_sets_df, col("terms"), ["pair", "trial", "side"], n_samples
    )
    similarity = estimate_similarity(
        min_by("signature", "side"), max_by("signature", "side")
    ).alias("alike")
    collision_rates = dict(
        signatures_df.groupBy("pair", "trial")
        .agg(similarity)
        .groupBy("pair")
        .avg("alike")
        .collect()
    )
    for pair, sides in enumerate(WEIGHT_PAIRS):
        jaccard = sum(map(min, *sides)) / sum(map(max, *sides))
        assert collision_rates[pair] == pytest.approx(
            jaccard, abs=4 * math.sqrt(jaccard * (1 - jaccard) / (n_trials * n_samples))
        )


def test_word_counts_are_case_insensitive(spark):
    docs_df = documents(spark, [(1, " b A\ta\nÉ é é c\xa0d"), (2, None)])
    assert [
        sorted(row[0]) for row in docs_df.select(word_counts()["weight"]).collect()
    ] == [[1, 1, 2, 3], []]


def test_edge_case_signatures_match_iff_word_counts_match(spark):
    rows = [*make_edge_case_documents(), (200, "words\n\nTWO")]
    docs_df = add_conflicting_columns(documents(spark, rows), "signature").repartition(
        5
    )
    signatures_df = compute_signatures(
        docs_df, word_counts(), ["doc_id", "text", "row", "weight", "signature"]
    )
    assert_no_python_udfs(signatures_df)
    actual = signatures_df.withColumn(
        "signature", signature_to_hex(col("signature"))
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*row[:2], "mine", "mine") for row in rows
    )
    pairs = {
        (tuple(sorted(split_words((row.text or "").lower()))), row.signature)
        for row in actual
    }
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    assert {len(row.signature) for row in actual} == {256}
    assert compute_signatures(documents(spark, []), word_counts()).collect() == []


def test_edit_similarity_approximates_exact_jaccard(spark):
    def compute_jaccard(left: str, right: str) -> float:
        left_counts, right_counts = (
            Counter(split_words(text.lower())) for text in (left, right)
        )
        return (left_counts & right_counts).total() / (
            left_counts | right_counts
        ).total()

    texts = [generate_prose(seed) for seed in range(300)]
    rows = [
        (n, text, text[: 3 * n] + texts[n - 1][:200], (n - 1) % 300)
        for n, text in enumerate(texts)
    ]
    edge_case_rows = [
        (300, None, "", 999),
        (301, "same", "SAME", 301),
        (301, "same", "SAME", 301),
        (None, "a", "a", None),
    ]
    versions_df = spark.createDataFrame(
        rows + edge_case_rows, "key long, text string, edited string, other_key long"
    ).coalesce(3)
    result_df = compute_edit_similarity(
        versions_df.withColumn("own", lit("mine")), keep=["key", "own"]
    )
    assert_no_python_udfs(result_df)
    actual = sorted(result_df.collect(), key=lambda row: (row.key is None, row.key))

    assert [row[-2:] for row in actual[300:]] == [
        (1, None),
        (1, 1),
        (1, 1),
        (None, None),
    ]
    assert [row.edited_sha256 for row in actual] == [
        hashlib.sha256(row[2].encode()).hexdigest() for row in rows + edge_case_rows
    ]
    expected = [
        (compute_jaccard(text, edited), compute_jaccard(text, texts[other_key]))
        for _, text, edited, other_key in rows
    ]
    errors = np.array([row[-2:] for row in actual[:300]]) - expected
    assert (abs(errors.mean(axis=0)) < 0.04).all() and (errors.std(axis=0) < 0.09).all()
    fingerprints_df = document_fingerprints(
        spark, {"documents": documents(spark, enumerate(texts))}
    )
    assert sorted(fingerprints_df.collect()) == [
        (row.key, row.fingerprint) for row in actual[:300]
    ]
