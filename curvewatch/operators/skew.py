"""Detect hot keys and mitigate data skew with salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

# Only the most frequent keys are treated as hot, which bounds the data collected and broadcast. Any other
# key holds less than 1/MAX_HOT_KEYS of the rows and takes the regular path, which is equally exact.
MAX_HOT_KEYS = 10_000


def find_oversized_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows and their required salt bucket count, ``n_slices``."""
    counts_df = df.groupBy(*keys).count().filter(col("count") > rows_per_task)
    top_keys_df = counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    return top_keys_df.select(
        *keys, ceil(col("count") / rows_per_task).cast("int").alias("n_slices")
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Materialize ``find_oversized_keys`` and return the result with a broadcast hint, or None if it is empty."""
    hot_keys_df = find_oversized_keys(df, keys, rows_per_task)
    arrow_table = hot_keys_df.toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema))
        if arrow_table.num_rows
        else None
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Inner join two DataFrames, salting the keys from ``find_hot_keys`` to distribute them across tasks.

    Hot-key rows in ``skewed_df`` are salted by a hash of their content, so the salt is deterministic across
    task retries. The matching rows in ``other_df`` are replicated to every salt bucket.
    """
    if hot_keys_df is None:
        return skewed_df.join(other_df, list(join_keys))
    keys = [name for name in hot_keys_df.columns if name != "n_slices"]
    n_salts = coalesce("n_slices", lit(1))
    salted_df = skewed_df.join(hot_keys_df, keys, "left").withColumn(
        "_slice", pmod(F.hash(*skewed_df.columns), n_salts)
    )
    replicated_df = other_df.join(hot_keys_df, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), n_salts - 1))
    )
    # The join's cost is driven by its output size. Based on input size alone, Spark might coalesce the salted
    # partitions or broadcast them, so pin both the partition count and the join strategy.
    n_partitions = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = salted_df.drop("n_slices").repartition(
        n_partitions, *join_keys, "_slice"
    )
    return (
        repartitioned_df.hint("merge")
        .join(replicated_df.drop("n_slices"), [*join_keys, "_slice"])
        .drop("_slice")
    )
