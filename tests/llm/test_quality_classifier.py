"""Test the Gaussian discriminant against a reference implementation and check its accuracy on held-out labels."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, arrow_udf, avg, col, lit, when

from curvewatch.llm import quality_classifier
from curvewatch.llm.quality_classifier import (
    GaussianDiscriminant,
    Moments,
    compute_class_moments,
    extract_example_statistics,
    text_statistics,
)
from curvewatch.llm.queries import quality_scores
from curvewatch.llm.tables import DOCUMENTS, LABELS, is_held_out
from curvewatch.sources.readers import read_dataset
from tests.llm.support import (
    documents,
    generate_corrupted_text,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def reference_features(text: str | None) -> list[float]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    chars = "".join(words)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    ratios = [
        *[
            (len(re.findall(pattern, chars)), len(chars))
            for pattern in ("[#*$%&|<>]", "[A-Z]", "[.,;:!?]")
        ],
        (len(words) - len(set(words)), len(words)),
        (max(Counter(words).values(), default=1) - 1, len(words)),
        (sum(left == right for left, right in pairwise(words)), len(words)),
        (
            len(
                {
                    start + n
                    for start, ngram in enumerate(ngrams)
                    if ngram_counts[ngram] > 1
                    for n in range(8)
                }
            ),
            len(words),
        ),
        (len(lines) - len(set(lines)), len(lines)),
    ]
    sizes = [
        len(words),
        len(chars) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    ]
    return [
        *map(math.log1p, sizes),
        *[math.sqrt(count / (total + 10)) for count, total in ratios],
    ]


def reference_scores(
    samples: list[np.ndarray], points: np.ndarray, shrinkage: float
) -> np.ndarray:
    covariances = [np.cov(sample.T, bias=True) for sample in samples]
    log_densities = []
    pooled_cov = np.average(
        covariances, axis=0, weights=[len(sample) for sample in samples]
    )
    shrinkage_target = np.diag(np.maximum(np.vstack(samples).var(axis=0), 1e-6))
    for sample, covariance in zip(samples, covariances):
        shrunk_cov = (1 - shrinkage) * (
            0.75 * covariance + 0.25 * pooled_cov
        ) + shrinkage * shrinkage_target
        centered = points - sample.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        log_densities.append(
            math.log(len(sample)) - distances / 2 - np.linalg.slogdet(shrunk_cov)[1] / 2
        )
    return np.exp(log_densities[1] - np.logaddexp(*log_densities))


def test_quality_scores_match_reference_end_to_end(spark):
    def make_mixed_quality_text(seed: int) -> str:
        return (
            f"{generate_prose(seed, 40 + seed)}\n" * (1 + (seed % 11 == 0))
            + generate_corrupted_text(seed)[: seed % 7 * 30]
        )

    labelled = [
        (1_000 + seed, make_mixed_quality_text(seed), int(seed % 7 + seed % 3 < 4))
        for seed in range(150)
    ]
    rows = [*[row[:2] for row in labelled], *make_edge_case_documents()]
    labels = spark.createDataFrame([row[::2] for row in labelled], LABEL_SCHEMA)
    scored = quality_scores(
        spark, {"documents": documents(spark, rows), "labels": labels}
    ).collect()
    training_rows = [
        row for row in labelled if zlib.crc32(str(row[0]).encode()) % 4 != 2
    ]
    samples = [
        np.array(
            [reference_features(row[1]) for row in training_rows if row[2] == label]
        )
        for label in (0, 1)
    ]
    expected = reference_scores(
        samples, np.array([reference_features(row[1]) for row in rows]), shrinkage=0.05
    )
    assert [row.score for row in scored] == pytest.approx(expected, abs=1e-6) and (
        abs(expected - 0.5) < 0.4
    ).sum() > 10


def test_discriminant_scores_match_reference(spark):
    rng = np.random.default_rng(0)
    samples = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift
        for n, shift in ((30, 0), (90, 1))
    ]
    points = np.vstack(samples)
    features = spark.createDataFrame(
        list(enumerate(points.tolist())), "doc_id long, statistics array<double>"
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 30)) for doc_id in range(120)], LABEL_SCHEMA
    )
    model = GaussianDiscriminant(
        compute_class_moments(features, labels, width=3), pooling=0.25, shrinkage=0.1
    )

    scores = [
        row[0] for row in features.select(model.score(col("statistics"))).collect()
    ]
    assert scores == pytest.approx(reference_scores(samples, points, shrinkage=0.1))


def test_label_broadcast_skips_unlabelled_rows_and_fallback_gives_same_means(
    spark, monkeypatch
):
    n_processed = spark.sparkContext.accumulator(0)

    @arrow_udf("array<double>")
    def extract_features(ids: pa.Array) -> pa.Array:
        n_processed.add(len(ids))
        return pa.array(
            [[float(doc_id)] for doc_id in ids.to_pylist()], pa.list_(pa.float64())
        )

    docs = spark.range(100, numPartitions=1).toDF("doc_id")
    labels = spark.range(4, numPartitions=1).selectExpr(
        "id AS doc_id", "id % 2 AS quality"
    )

    def compute_class_means() -> dict:
        features = extract_example_statistics(docs, extract_features("doc_id"), labels)
        return {
            label: moments.mean.item()
            for label, moments in compute_class_moments(
                features, labels, width=1
            ).items()
        }

    assert compute_class_means() == {0: 1, 1: 2} and n_processed.value == 4
    monkeypatch.setattr(quality_classifier, "MAX_BROADCAST_LABELS", 3)
    assert compute_class_means() == {0: 1, 1: 2}


def test_separates_equal_mean_classes_by_variance(spark):
    model = GaussianDiscriminant(
        {
            0: Moments(50, np.zeros(1), np.array([[100.0]])),
            1: Moments(50, np.zeros(1), np.eye(1)),
        }
    )
    scores = (
        spark.range(1)
        .select(*[model.score(array(lit(value))) for value in (-1e6, 0.0, 30.0)])
        .first()
    )
    assert scores[0] == 0 and scores[1] > 0.6 and scores[2] < 0.01


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir)
    labels = read_dataset(spark, sample_dir, LABELS)
    held_out = scores.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy("quality").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.1

    flipped_quality = when(is_held_out("doc_id", 4), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    masked_docs = read_dataset(spark, sample_dir, DOCUMENTS).withColumns(
        {"lang": lit("?"), "source": lit("?")}
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(
    "labels, constant",
    [
        ([], 1.0),
        ([(1, 1), (2, 0), (2, 1), (5, None), (6, 7), (None, 0), (999, 0)], 1.0),
        ([(1, 0), (1, 0)], 0.0),
        ([(1, 1), (108, 0)], None),
        ([(100, 1), (101, 0)], 0.5),
    ],
)
def test_handles_edge_case_rows_and_insufficient_labels(spark, labels, constant):
    features = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "label"
    ).withColumn("statistics", text_statistics())
    model = GaussianDiscriminant(
        compute_class_moments(features, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    scores = [
        row[0] for row in features.select(model.score(col("statistics"))).collect()
    ]
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for score in scores
    )
    assert constant is None or scores == pytest.approx([constant] * len(scores))
