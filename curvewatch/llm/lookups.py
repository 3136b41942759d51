"""Join per-key lookup values back to their rows, salting hot keys to handle skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from curvewatch.llm.columns import unique_column_name
from curvewatch.operators.skew import find_oversized_keys
from curvewatch.sources.workspace import checkpoint

# Keys above this row count are salted into buckets of about this size. Does not affect results.
ROWS_PER_SLICE = 100_000


def skew_aware_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, max_rows_per_key: float = math.inf
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have at most one row per ``key``.

    Hot keys are salted by source partition ID, which also spreads out exact duplicate rows. The lookup row
    is replicated for every salt, so the join stays correct if a task retry changes a row's salt. Hot keys
    are broadcast as hashes to bound the broadcast size regardless of key width.
    Hot key detection is skipped if the upper bound ``max_rows_per_key`` is at most ``ROWS_PER_SLICE``.
    """
    if max_rows_per_key <= ROWS_PER_SLICE:
        return rows.join(lookup, key, "left")
    hash_col, n_salts_col, salt_col = (
        unique_column_name(rows, base_name)
        for base_name in ("digest", "n_slices", "slice")
    )
    hot_keys = checkpoint(
        find_oversized_keys(
            rows.select(xxhash64(key).alias(hash_col)), [hash_col], ROWS_PER_SLICE
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, key, "left")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys.toDF(hash_col, n_salts_col)),
            xxhash64(key) == col(hash_col),
            "left",
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    n_salts = coalesce(n_salts_col, lit(1))
    salted_rows = add_salt(rows, spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, salt_col], "left").drop(salt_col)
