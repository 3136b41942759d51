"""Approximate nearest neighbour search by cosine similarity, at a cost linear in the number of vectors.

Similar vectors tend to have the same nearest pivots among a small set of pivot vectors. Sorting by that
pivot ranking (a permutation prefix; Esuli, "PP-Index", 2009) colocates them, and the sorted rows are split
into equal-sized blocks that are searched exactly. Blocks are split by row count, so dense clusters and
duplicate vectors cannot cause task skew. Several orderings with different pivots recover neighbours lost at
block boundaries, and more are added until an exact search on a validation sample confirms the recall.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit, xxhash64

from curvewatch.operators.ranking import top_per_group
from curvewatch.sources.workspace import checkpoint

_LOG = logging.getLogger(__name__)

_PIVOT_BITS = 8
_PREFIX_LENGTH = 7
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class NeighbourSearch:
    """Find ``k`` neighbours such that a ``target_share`` are within ``slack`` of the exact similarity at their rank.

    The block size doubles after any pass that makes no progress, which guarantees termination.
    """

    k: int = 5
    slack: float = 0.01
    target_share: float = 0.97
    block_size: int = 512
    orderings_per_pass: int = 4
    panel_size: int = 256

    def run(self, vectors: DataFrame) -> DataFrame:
        """Rank each ``neighbour`` by ``similarity``. Input rows need a unique string ``id`` and a unit ``vector``."""
        vectors = checkpoint(vectors.select("id", "vector"))
        n_vectors = vectors.count()
        if n_vectors < 2:
            return vectors.sparkSession.createDataFrame(
                [], "id string, rank int, neighbour string, similarity double"
            )
        k = min(self.k, n_vectors - 1)
        ground_truth = self._exact_similarities(vectors, k)
        top_k = None
        previous_metrics = None
        block_size = max(self.block_size, 2 * k)
        for seed in itertools.count():
            matches = self._search_blocks(vectors, n_vectors, k, block_size, seed)
            candidates = (
                matches if top_k is None else matches.unionByName(top_k.drop("rank"))
            )
            # Candidates per id are bounded, so deduplication and ranking can share one shuffle.
            pairs = candidates.repartition("id").groupBy("id", "neighbour")
            deduplicated = pairs.agg(F.max("similarity").alias("similarity"))
            top_k = checkpoint(
                top_per_group(
                    deduplicated, ["id"], [desc("similarity"), "neighbour"], k
                )
            )
            recall_expr = count_if(
                col("similarity") >= col("exact") - self.slack
            ) / count("exact")
            n_rows, recall = (
                top_k.join(broadcast(ground_truth), ["id", "rank"], "left")
                .agg(count("*"), recall_expr)
                .first()
            )
            _LOG.info(
                "Neighbour search, pass %d: %.1f%% of the panel's rows are good",
                seed + 1,
                100 * recall,
            )
            if recall >= self.target_share and n_rows == n_vectors * k:
                return top_k.select("id", "rank", "neighbour", "similarity")
            if (n_rows, recall) == previous_metrics:
                block_size *= 2
            previous_metrics = n_rows, recall

    def _exact_similarities(self, vectors: DataFrame, k: int) -> DataFrame:
        """Compute the ``exact`` similarity at each ``rank`` for ``panel_size`` sampled ids, in one full scan."""
        sample = _sample_vectors(vectors, self.panel_size, seed=-1)
        ids = sample["id"].combine_chunks()
        queries = _to_matrix(sample)

        def find_partition_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_scores = np.full((len(ids), k + 1), -np.inf)
            for batch in batches:
                scores = np.hstack(
                    [top_scores, queries @ _to_matrix(pa.table(batch)).T]
                )
                top_scores = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1) :]
            yield pa.record_batch(
                {
                    "id": ids.take(np.repeat(np.arange(len(ids)), k + 1)),
                    "exact": top_scores.ravel(),
                }
            )

        partition_scores = vectors.mapInArrow(
            find_partition_top_k, "id string, exact double"
        )
        ranked = top_per_group(partition_scores, ["id"], [desc("exact")], k + 1)
        # Drop rank 1, since each vector's best match is itself.
        return checkpoint(
            ranked.filter(col("rank") > 1).withColumn("rank", col("rank") - 1)
        )

    def _search_blocks(
        self, vectors: DataFrame, n_vectors: int, k: int, block_size: int, seed: int
    ) -> DataFrame:
        """Return each id's top ``k`` matches within its block, for every ordering in one pass."""
        n_pivots = min(max(16, 4 * n_vectors // block_size), 1 << _PIVOT_BITS)
        sampled_pivots = _to_matrix(
            _sample_vectors(vectors, n_pivots * self.orderings_per_pass, seed)
        )
        pivot_sets = np.array_split(
            sampled_pivots, min(self.orderings_per_pass, len(sampled_pivots))
        )

        def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _to_matrix(pa.table(batch))
                for ordering, pivots in enumerate(pivot_sets):
                    labelled = batch.append_column(
                        "ordering", pa.array(np.full(len(matrix), ordering))
                    )
                    yield labelled.append_column(
                        "prefix", pa.array(_permutation_prefix(matrix, pivots))
                    )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, block_size):
                orderings = block["ordering"].to_numpy()
                for ordering in np.unique(orderings):
                    yield from _top_k_neighbours(
                        block.filter(orderings == ordering), k
                    ).to_batches()

        prefixed = vectors.mapInArrow(
            add_prefixes,
            "id string, vector array<double>, ordering bigint, prefix bigint",
        )
        order_by = ["ordering", "prefix", xxhash64("id", "ordering", lit(seed))]
        n_rows = n_vectors * len(pivot_sets)
        parallelism = min(
            vectors.sparkSession.sparkContext.defaultParallelism,
            n_rows // (2 * block_size),
        )
        partitioned = prefixed.repartitionByRange(
            max(parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK)), *order_by
        )
        return partitioned.sortWithinPartitions(*order_by).mapInArrow(
            search_partition, "id string, neighbour string, similarity double"
        )


def _sample_vectors(vectors: DataFrame, n: int, seed: int) -> pa.Table:
    """Return a deterministic pseudorandom sample of up to ``n`` rows."""
    return vectors.orderBy(xxhash64("id", lit(seed))).limit(n).toArrow()


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _permutation_prefix(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pack the indices of each row's nearest pivots into one integer, with the nearest in the highest bits."""
    nearest = np.argsort(-(matrix @ pivots.T), axis=1)[:, :_PREFIX_LENGTH]
    return nearest @ (1 << (_PIVOT_BITS * np.arange(nearest.shape[1])[::-1]))


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Rechunk record batches into blocks of ``block_size`` rows; the last block also includes the remainder."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= 2 * block_size:
            yield buffer.slice(0, block_size)
            buffer = buffer.slice(block_size)
    if buffer is not None:
        yield buffer


def _top_k_neighbours(block: pa.Table, k: int) -> pa.Table:
    matrix = _to_matrix(block)
    k = min(k, len(matrix) - 1)
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)
    rows = np.repeat(np.arange(len(matrix)), k)
    matches = np.argpartition(-similarities, k, axis=1)[:, :k].ravel()
    ids = block["id"]
    return pa.table(
        {
            "id": ids.take(rows),
            "neighbour": ids.take(matches),
            "similarity": similarities[rows, matches].clip(-1, 1),
        }
    )
