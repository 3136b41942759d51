"""Fit a hidden Markov model to any number of series with distributed Baum-Welch iterations.

Each iteration is one pass: tasks run forward-backward on their own series, and Spark sums a few
dozen sufficient statistics.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from curvewatch.operators.least_squares import sum_over_batches

_LOG = logging.getLogger(__name__)


class HiddenMarkovModel(NamedTuple):
    """Initial and transition probabilities, and per-state Gaussian emissions with diagonal covariance."""

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def _extract_observations(
    batch: pa.RecordBatch, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    observations = batch["series"].flatten()
    values = np.column_stack([observations.field(name).to_numpy() for name in features])
    return values, pc.list_value_length(batch["series"]).to_numpy()


def _forward_backward(
    model: HiddenMarkovModel, values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return state posteriors, expected transition counts and log-likelihood, vectorised over concatenated series."""
    log_density = -0.5 * (
        (values[:, None] - model.means) ** 2 / model.variances + np.log(model.variances)
    ).sum(axis=2)
    shift = log_density.max(axis=1, keepdims=True)
    density = np.exp(log_density - shift)
    offsets = np.cumsum(lengths) - lengths
    rows_by_step = [offsets[lengths > step] + step for step in range(lengths.max())]
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty_like(shift)
    for step, rows in enumerate(rows_by_step):
        joint = density[rows] * (
            forward[rows - 1] @ model.transitions if step else model.initial
        )
        scale[rows] = joint.sum(axis=1, keepdims=True)
        forward[rows] = joint / scale[rows]
    transition_counts = np.zeros_like(model.transitions)
    for rows in reversed(rows_by_step[1:]):
        weighted_backward = density[rows] * backward[rows] / scale[rows]
        backward[rows - 1] = weighted_backward @ model.transitions.T
        transition_counts += forward[rows - 1].T @ weighted_backward
    return (
        forward * backward,
        transition_counts * model.transitions,
        float((np.log(scale) + shift).sum()),
    )


def _run_baum_welch_step(
    series_df: DataFrame,
    features: Sequence[str],
    model: HiddenMarkovModel,
    min_variances: np.ndarray,
) -> tuple[HiddenMarkovModel, float]:
    """Run one iteration and return the updated model and the input model's log-likelihood per observation."""
    n_states, n_features = model.means.shape
    widths = [1, n_states, 1, n_features, n_features]

    def compute_sufficient_stats(batch: pa.RecordBatch) -> np.ndarray:
        values, lengths = _extract_observations(batch, features)
        posteriors, transition_counts, log_likelihood = _forward_backward(
            model, values, lengths
        )
        initial_counts = posteriors[np.cumsum(lengths) - lengths].sum(axis=0)
        stats = np.column_stack(
            [
                initial_counts,
                transition_counts,
                posteriors.sum(axis=0),
                posteriors.T @ values,
                posteriors.T @ values**2,
            ]
        )
        return np.append(stats, log_likelihood)

    totals = sum_over_batches(
        series_df.select("series"), compute_sufficient_stats, n_states * sum(widths) + 1
    )
    initial_counts, transition_counts, occupancy, sums, sum_squares = np.hsplit(
        totals[:-1].reshape(n_states, -1), np.cumsum(widths)[:-1]
    )
    # A pseudocount of one per state and transition keeps unused states defined and all transitions possible.
    means = (sums + model.means) / (occupancy + 1)
    variances = (sum_squares + model.variances + model.means**2) / (
        occupancy + 1
    ) - means**2
    updated_model = HiddenMarkovModel(
        initial=(initial_counts[:, 0] + 1) / (initial_counts + 1).sum(),
        transitions=(transition_counts + 1)
        / (transition_counts + 1).sum(axis=1, keepdims=True),
        means=means,
        variances=np.maximum(variances, min_variances),
    )
    return updated_model, totals[-1] / max(occupancy.sum(), 1)


def fit_hidden_states(
    series_df: DataFrame,
    features: Sequence[str],
    model: HiddenMarkovModel,
    min_variances: np.ndarray,
    max_iterations: int = 20,
    tolerance: float = 0.005,
) -> tuple[HiddenMarkovModel, bool]:
    """Fit from an initial ``model`` until the log-likelihood per observation improves by less than ``tolerance``.

    Returns the fitted model and whether it converged within ``max_iterations``.
    ``series_df`` is the checkpointed output of ``collect_series``, and ``features`` are non-null fields of it.
    """
    previous_log_likelihood = -np.inf
    for iteration in range(1, max_iterations + 1):
        model, log_likelihood = _run_baum_welch_step(
            series_df, features, model, min_variances
        )
        _LOG.info(
            "Hidden states, iteration %d: log-likelihood %.4f per observation",
            iteration,
            log_likelihood,
        )
        if log_likelihood - previous_log_likelihood < tolerance:
            return model, True
        previous_log_likelihood = log_likelihood
    _LOG.warning("Hidden states: still improving after %d iterations", max_iterations)
    return model, False


def label_hidden_states(
    series_df: DataFrame, features: Sequence[str], model: HiddenMarkovModel
) -> DataFrame:
    """Return one row per observation, with its most likely ``state`` and that state's posterior ``probability``."""
    entity_cols = [name for name in series_df.columns if name != "series"]

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, lengths = _extract_observations(batch, features)
            posteriors, _, _ = _forward_backward(model, values, lengths)
            entities = batch.select(entity_cols).take(
                np.repeat(np.arange(batch.num_rows), lengths)
            )
            observations = pa.RecordBatch.from_struct_array(batch["series"].flatten())
            labels = [
                posteriors.argmax(axis=1).astype("int32"),
                posteriors.max(axis=1).clip(max=1),
            ]
            yield pa.record_batch(
                [*entities.columns, *observations.columns, *labels], names=output_cols
            )

    template_df = series_df.select(
        *entity_cols,
        inline("series"),
        lit(0).alias("state"),
        lit(0.0).alias("probability")
    )
    output_cols = template_df.columns
    return series_df.mapInArrow(label_batches, template_df.schema)
