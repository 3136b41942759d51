"""Solve normal equations whose Gram matrix is a sum over any number of rows.

The rows stay distributed. The driver collects only vectors with one entry per unknown, and the Gram
matrix itself if the number of unknowns is small.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewatch.sources.workspace import checkpoint

Vector = np.ndarray
LinearMap = Callable[[Vector], Vector]

# A Gram matrix of this many unknowns takes 8 MB.
MAX_DENSE_UNKNOWNS = 1_000


def build_gram_operator(
    vectors: DataFrame, unknowns: pa.Array, max_dense: int = MAX_DENSE_UNKNOWNS
) -> LinearMap:
    """Build the linear operator ``x -> sum(weight * v * (v . x))`` over a DataFrame of sparse vectors ``v``.

    ``vectors`` has a ``weight`` and ``entries``, an array of ``(unknown, value)`` in which every unknown is
    in ``unknowns`` and occurs at most once. Up to ``max_dense`` unknowns, the matrix is materialised in one
    pass. Above that, the vectors are checkpointed and each call to the operator scans them.
    """
    size = len(unknowns)
    vectors = vectors.select("entries", "weight")

    def to_weighted_coo(batch: pa.RecordBatch) -> tuple[Vector, Vector, Vector, Vector]:
        entries = batch["entries"].flatten()
        rows = np.repeat(
            np.arange(batch.num_rows), pc.list_value_length(batch["entries"]).to_numpy()
        )
        columns = pc.index_in(entries.field("unknown"), unknowns).to_numpy()
        return (
            rows,
            columns,
            entries.field("value").to_numpy(),
            batch["weight"].to_numpy(),
        )

    def compute_gram_matrix(batch: pa.RecordBatch) -> Vector:
        rows, columns, values, weights = to_weighted_coo(batch)
        dense = np.zeros((batch.num_rows, size))
        dense[rows, columns] = values
        return ((dense.T * weights) @ dense).ravel()

    def compute_gram_product(batch: pa.RecordBatch, x: Vector) -> Vector:
        rows, columns, values, weights = to_weighted_coo(batch)
        projections = weights * np.bincount(rows, values * x[columns], batch.num_rows)
        return np.bincount(columns, values * projections[rows], size)

    if size > max_dense:
        vectors = checkpoint(vectors)
        return lambda x: sum_over_batches(
            vectors, lambda batch: compute_gram_product(batch, x), size
        )
    return (
        sum_over_batches(vectors, compute_gram_matrix, size * size)
        .reshape(size, size)
        .dot
    )


def sum_over_batches(
    rows: DataFrame, summarise: Callable[[pa.RecordBatch], Vector], size: int
) -> Vector:
    """Apply ``summarise`` to each Arrow batch and sum the resulting vectors of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((summarise(batch) for batch in batches), np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "cell bigint, amount double")
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(size)
    result[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return result


def conjugate_gradients(
    matvec: LinearMap, target: Vector, scale: Vector, start: Vector, tolerance: Vector
) -> Vector:
    """Solve ``matvec(x) = target`` for a positive semi-definite operator, to a per-equation ``tolerance``.

    ``scale`` is the diagonal preconditioner. If the operator is singular, the solution preserves the
    ``scale``-weighted null-space component of the initial guess ``start``.
    """
    solution = start.astype(float)
    residual = target - matvec(solution)
    direction = residual / scale
    rho = residual @ direction
    for _ in range(20 * len(target) + 100):
        if np.all(np.abs(residual) <= tolerance):
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_rho = rho
        rho = residual @ (residual / scale)
        direction = residual / scale + (rho / previous_rho) * direction
    raise ArithmeticError("The least-squares fit did not converge")
