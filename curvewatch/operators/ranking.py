"""Top-k ranking and latest-record selection.

Filtering on ``row_number`` lets Spark keep only each group's top rows within every input partition
before the shuffle, so no task receives all the rows of a large group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``rank``. ``order_by`` must define a total order."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias("rank"), "*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based ``rank``. ``order_by`` must define a total order."""
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col("rank") <= k)


def filter_max_with_ties(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with their group's maximum value. Intended for aggregated data, such as one row per day."""
    with_max_df = df.withColumn(
        "_highest", F.max(value_col).over(Window.partitionBy(*group_cols))
    )
    return with_max_df.filter(col(value_col) == col("_highest")).drop("_highest")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Null versions are treated as the oldest."""
    return top_per_group(
        df, keys, [col(name).desc_nulls_last() for name in version_cols], 1
    ).drop("rank")


def mean_absolute_scores(
    df: DataFrame,
    entity_cols: Sequence[str],
    columns: Sequence[str],
    missing_as_zero: bool,
) -> DataFrame:
    """Compute the mean absolute value as ``score`` per entity and ``category`` (a column name) in one scan.

    Nulls count as 0 with ``missing_as_zero``. Otherwise they are skipped, and an all-null column
    produces no row.
    """
    abs_values = {
        name: F.abs(coalesce(name, lit(0)) if missing_as_zero else col(name))
        for name in columns
    }
    wide_df = df.groupBy(*entity_cols).agg(
        *[avg(abs_value).alias(name) for name, abs_value in abs_values.items()]
    )
    return wide_df.unpivot(
        list(entity_cols), list(columns), "category", "score"
    ).filter(col("score").isNotNull())


def rank_top_per_measure(
    df: DataFrame,
    entity_cols: Sequence[str],
    columns: Sequence[str],
    k: int,
    missing_as_zero: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` entities by mean absolute value for each column, breaking ties by ascending name."""
    scores_df = mean_absolute_scores(
        df, [*within, *entity_cols], columns, missing_as_zero
    )
    top_df = top_per_group(
        scores_df, [*within, "category"], [desc("score"), *entity_cols], k
    )
    return top_df.select(*within, "category", "rank", *entity_cols, "score")
