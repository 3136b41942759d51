"""Shuffle rows uniformly into shards of exact sizes, with a single exchange.

Under a uniform permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. Sampling that allocation matrix first (Gustedt, 2003) leaves three steps: each
partition permutes its rows and splits them according to its row of the matrix, the rows are exchanged, and
each shard permutes the rows it receives. To maintain parallelism when there are few shards, the last step
assigns a shard's rows to random buckets, permutes each bucket and concatenates the buckets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from curvewatch.llm.bits import compress_integers, decompress_integers
from curvewatch.llm.columns import unique_column_name
from curvewatch.sources.workspace import checkpoint

# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
PARTS_PER_TASK = 8
# ``monotonically_increasing_id`` stores a row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within each shard.

    Shard sizes differ by at most one row, and every permutation is equally likely. Assignment ignores column
    values, so nulls and duplicates are distributed like any other rows. The result is deterministic for a
    given seed, input and partitioning.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError("n_shards must be positive, and the seed must not be negative")
    row_id_col, bucket_col, offset_col = (
        unique_column_name(df, stem) for stem in ("serial", "part", "first_slot")
    )
    permuted = (
        df.withColumn(row_id_col, monotonically_increasing_id())
        .sortWithinPartitions(xxhash64(lit(seed), lit("send"), row_id_col))
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    # The allocation matrix depends on these exact partitions, so they must not be recomputed after executor loss.
    permuted = checkpoint(permuted)
    row_counts = dict(
        permuted.groupBy(shiftright(row_id_col, _POSITION_BITS)).count().collect()
    )
    partition_sizes = np.array(
        [row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)]
    )

    # Use at least as many output partitions as input partitions to bound task size regardless of session config.
    n_tasks = max(
        len(partition_sizes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    n_rows = partition_sizes.sum()
    n_buckets = math.ceil(PARTS_PER_TASK * n_tasks / n_shards)
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    shard = _assign_shard(col(row_id_col), partition_sizes, shard_sizes, seed).alias(
        "shard"
    )
    bucket_id = pmod(
        xxhash64(lit(seed), lit("deal"), row_id_col), lit(n_buckets)
    ).alias("number")
    bucketed = permuted.withColumn(bucket_col, struct(shard, bucket_id))
    offset = F.sum("count").over(
        Window.partitionBy(col(bucket_col)["shard"]).orderBy(bucket_col)
    ) - col("count")
    offsets = checkpoint(
        bucketed.groupBy(bucket_col)
        .count()
        .select(bucket_col, offset.alias(offset_col))
    )

    shuffled = bucketed.repartition(n_tasks, bucket_col).join(
        offsets.hint("shuffle_hash"), bucket_col, "left"
    )
    window = Window.partitionBy(bucket_col).orderBy(
        xxhash64(lit(seed), lit("receive"), row_id_col), row_id_col
    )
    slot = col(offset_col) + row_number().over(window) - 1
    return shuffled.withColumns({"shard": col(bucket_col)["shard"], "slot": slot}).drop(
        row_id_col, bucket_col, offset_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one ``shard=N`` Parquet directory per shard, with each file sorted by slot. Fail if the output exists."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, mode="errorifexists"
    )


def sample_partition_allocation(
    partition: int, partition_sizes: np.ndarray, shard_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that a partition sends to each shard.

    The partition range is bisected repeatedly, with one draw splitting the shard capacities between the halves.
    Each draw is seeded by its range, so all tasks agree on the allocation matrix without materializing it.
    """
    low = 0
    high = len(partition_sizes)
    allocation = shard_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = draw_without_replacement(
            allocation, partition_sizes[low:middle].sum(), [seed, low, high]
        )
        low, high, allocation = (
            (low, middle, left_counts)
            if partition < middle
            else (middle, high, allocation - left_counts)
        )
    return allocation


def draw_without_replacement(
    category_sizes: np.ndarray, n_draws: int, seed: list[int]
) -> np.ndarray:
    """Sample from a multivariate hypergeometric distribution. NumPy's sampler rejects a billion items or more.

    Binomial draws add or remove items until the sample has the requested size. Each step treats all items
    equally, so every subset of that size is equally likely.
    """
    rng = np.random.default_rng(seed)
    counts = np.zeros_like(category_sizes)
    while deficit := n_draws - counts.sum():
        pool = category_sizes - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _assign_shard(
    row_id: Column, partition_sizes: np.ndarray, shard_sizes: np.ndarray, seed: int
) -> Column:
    """Map each row id to its shard.

    Only the row id is sent to Python. Each task needs the matrix's marginal totals, at about two bytes each.
    """
    packed_sizes = compress_integers(partition_sizes)

    @arrow_udf("int")
    def lookup_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_partition, shard_ends = None, None
        for row_ids in batches:
            partitions, positions = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
            shards = np.empty(len(row_ids), np.int32)
            for partition in np.unique(partitions):
                if partition != cached_partition:
                    cached_partition = partition
                    shard_ends = sample_partition_allocation(
                        partition, decompress_integers(packed_sizes), shard_sizes, seed
                    ).cumsum()
                in_partition = partitions == partition
                shards[in_partition] = np.searchsorted(
                    shard_ends, positions[in_partition], side="right"
                )
            yield pa.array(shards)

    return lookup_shards(row_id)
