"""Pandas UDFs for fitting short series where Spark has no built-in expression. Each takes an array column."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Approximate number of candidate segments the dynamic program scores per batch, regardless of series length.
_SEGMENT_BATCH_SIZE = 1 << 20


def isotonic_fit(values: Column) -> Column:
    """Fit a non-decreasing sequence to an integer array by least squares (isotonic regression)."""

    @pandas_udf("array<double>")
    def fit(series: pd.Series) -> pd.Series:
        return series.map(_pool_adjacent_violators)

    return fit(values)


def _pool_adjacent_violators(values: np.ndarray) -> np.ndarray:
    if np.all(values[1:] >= values[:-1]):
        return values.astype(float)
    totals, sizes = [], []
    for total in values.tolist():
        size = 1
        while totals and totals[-1] * size > total * sizes[-1]:
            total, size = total + totals.pop(), size + sizes.pop()
        totals.append(total)
        sizes.append(size)
    return np.repeat([total / size for total, size in zip(totals, sizes)], sizes)


def find_optimal_segments(values: Column, n_segments: int) -> Column:
    """Find the piecewise-constant segmentation of a non-empty array that minimizes squared error.

    Returns a struct with the zero-based segment ``starts`` and the total ``squared_error``.
    """

    @pandas_udf("starts array<int>, squared_error double")
    def fit(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_solve_segmentation(array, n_segments) for array in series],
            columns=["starts", "squared_error"],
        )

    return fit(values)


def _solve_segmentation(values: np.ndarray, n_segments: int) -> tuple[list[int], float]:
    """Minimize squared error with dynamic programming, by maximizing the sum of (segment sum)^2 / (segment size)."""
    n = len(values)
    n_segments = min(n_segments, n)
    boundaries = np.arange(n + 1)
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - np.median(values))])
    best_scores = np.full((n_segments + 1, n + 1), -np.inf)
    best_scores[0, 0] = 0.0
    backpointers = np.zeros((n_segments + 1, n + 1), dtype=int)
    for ends in np.array_split(
        boundaries[1:], min(n, 1 + n * n // _SEGMENT_BATCH_SIZE)
    ):
        sizes = ends[:, None] - boundaries
        gains = np.where(
            sizes > 0,
            (prefix_sums[ends, None] - prefix_sums) ** 2 / np.maximum(sizes, 1),
            -np.inf,
        )
        for k in range(1, n_segments + 1):
            candidate_scores = best_scores[k - 1] + gains
            backpointers[k, ends] = candidate_scores.argmax(axis=1)
            best_scores[k, ends] = candidate_scores[
                np.arange(len(ends)), backpointers[k, ends]
            ]
    starts = [n]
    for k in range(n_segments, 0, -1):
        starts.insert(0, int(backpointers[k, starts[0]]))
    squared_error = sum(
        segment.var() * len(segment) for segment in np.split(values, starts[1:-1])
    )
    return starts[:-1], float(squared_error)
