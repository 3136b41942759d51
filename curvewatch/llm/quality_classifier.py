"""Classify text quality with regularized quadratic discriminant analysis (QDA).

Each class is modeled as a Gaussian over a few transformed text statistics. Spark aggregates per-class moments
over all labeled rows. The covariance matrices are shrunk and factorized once, and each score is then derived
from the difference of two log-densities.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, col, lit
from pyspark.sql.types import ArrayType, DoubleType

from curvewatch.llm.batches import map_texts
from curvewatch.llm.text_profile import TextProfile

POOR, GOOD = 0, 1
# Broadcast threshold for labeled ids. At this size their hash table takes about 50 MB.
MAX_BROADCAST_LABELS = 1_000_000


def _variance_stabilized_ratio(count: int, total: int) -> float:
    """Return the square root of a ratio, which stabilizes its variance, with smoothing for very short texts."""
    return math.sqrt(count / (total + 10))


STATISTICS = {
    "length": lambda text: math.log1p(text.n_words),
    "word_length": lambda text: math.log1p(text.word_chars / max(text.n_words, 1)),
    "line_length": lambda text: math.log1p(text.n_words / max(text.n_lines, 1)),
    "symbols": lambda text: _variance_stabilized_ratio(text.n_symbols, text.word_chars),
    "capitals": lambda text: _variance_stabilized_ratio(
        text.n_capitals, text.word_chars
    ),
    "punctuation": lambda text: _variance_stabilized_ratio(
        text.n_punctuation, text.word_chars
    ),
    "reused_words": lambda text: _variance_stabilized_ratio(
        text.n_reused_words, text.n_words
    ),
    "top_word": lambda text: _variance_stabilized_ratio(
        text.n_top_reuses, text.n_words
    ),
    "stutters": lambda text: _variance_stabilized_ratio(text.n_stutters, text.n_words),
    "repeated_passages": lambda text: _variance_stabilized_ratio(
        text.n_repeat_words, text.n_words
    ),
    "repeated_lines": lambda text: _variance_stabilized_ratio(
        text.n_dup_lines, text.n_lines
    ),
}


def text_statistics(text: str = "text") -> Column:
    """Compute the ``STATISTICS`` of a text as a feature array. Empty or null texts yield all zeros."""

    def extract_features(data: bytes) -> list[float]:
        profile = TextProfile(data)
        return [statistic(profile) for statistic in STATISTICS.values()]

    return map_texts(extract_features, text, ArrayType(DoubleType()))


@dataclass(frozen=True)
class Moments:
    """The example count, mean and covariance of one class."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class Gaussian:
    """The prior and density of one class. Stores the inverse Cholesky factor to avoid a linear solve when scoring."""

    def __init__(self, prior: float, mean: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(cholesky_factor).T
        self._constant = math.log(prior) - np.log(cholesky_factor.diagonal()).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        return (
            self._constant
            - np.square((features - self._mean) @ self._whitening).sum(axis=1) / 2
        )


class GaussianDiscriminant:
    """A binary Gaussian classifier with covariance shrinkage.

    ``pooling`` blends each class covariance with the pooled covariance. ``shrinkage`` then blends the result
    with a diagonal matrix of the overall variances, which keeps it invertible for any sample size.
    """

    def __init__(
        self,
        class_moments: dict[int, Moments],
        pooling: float = 0.25,
        shrinkage: float = 0.05,
    ):
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        n_examples = sum(moments.count for moments in class_moments.values())
        weighted_moments = [
            (moments.count / n_examples, moments) for moments in class_moments.values()
        ]
        global_mean = sum(prior * moments.mean for prior, moments in weighted_moments)
        pooled_cov = sum(
            prior * moments.covariance for prior, moments in weighted_moments
        )
        variances = sum(
            prior * (moments.covariance.diagonal() + (moments.mean - global_mean) ** 2)
            for prior, moments in weighted_moments
        )
        self._classes = {}
        for label, moments in class_moments.items():
            blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * np.diag(
                np.maximum(variances, 1e-6)
            )
            self._classes[label] = Gaussian(
                moments.count / n_examples, moments.mean, shrunk_cov
            )

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is ``GOOD``.

        The score is always 1 if there were no ``POOR`` training examples, and 0 if there were only ``POOR`` ones.
        """
        if len(self._classes) < 2:
            return lit(float(POOR not in self._classes))
        good_class = self._classes[GOOD]
        poor_class = self._classes[POOR]

        @arrow_udf(DoubleType())
        def predict_probability(batch: pa.Array) -> pa.Array:
            features = batch.flatten().to_numpy().reshape(len(batch), -1)
            log_odds = good_class.log_density(features) - poor_class.log_density(
                features
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_probability(statistics)


def extract_example_statistics(
    docs: DataFrame, statistics: Column, labels: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for at least the labeled documents, as input to ``compute_class_moments``.

    If the labels are small enough to broadcast, unlabeled documents are filtered out map-side. Otherwise
    statistics are computed for all documents, so the join with the labels shuffles statistics instead of texts.
    """
    if labels.count() <= MAX_BROADCAST_LABELS:
        docs = docs.join(broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    return docs.select("doc_id", statistics.alias("statistics"))


def compute_class_moments(
    doc_statistics: DataFrame, labels: DataFrame, width: int = len(STATISTICS)
) -> dict[int, Moments]:
    """Compute per-class moments from (``doc_id``, ``statistics``) rows and (``doc_id``, ``quality``) labels.

    Rows and labels are deduplicated. Conflicting labels and labels other than 0 and 1 are ignored.
    """
    valid_labels = (
        labels.filter(col("quality").isin(POOR, GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    features = [col("statistics")[index] for index in range(width)]
    products = [
        left * right for left, right in combinations_with_replacement(features, 2)
    ]
    examples = (
        doc_statistics.select("doc_id", "statistics")
        .distinct()
        .join(valid_labels, "doc_id")
    )
    summary = examples.groupBy("label").agg(
        F.count("*"), array(*map(avg, features)), array(*map(avg, products))
    )
    class_moments = {}
    for label, count, means, mean_products in sorted(summary.collect()):
        second_moments = np.zeros((width, width))
        upper_indices = np.triu_indices(width)
        second_moments[upper_indices] = second_moments.T[upper_indices] = mean_products
        class_moments[label] = Moments(
            count, np.array(means), second_moments - np.outer(means, means)
        )
    return class_moments
