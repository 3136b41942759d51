"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_summary(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_values``, ``lowest``, the exact ``median`` and ``highest`` per key from value counts.

    The histogram has one row per key and value, so a task processes only a group's distinct values rather
    than its raw rows. Values with a count of 0 are ignored, except by the additional ``aggregates``.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "_reached": F.sum(count_col).over(running_window),
            "_total": F.sum(count_col).over(full_window),
        }
    )
    observed_value = when(col(count_col) > 0, col(value_col))
    lower_median = F.min(when(col("_reached") * 2 >= col("_total"), observed_value))
    upper_median = F.min(when(col("_reached") * 2 > col("_total"), observed_value))
    return cumulative_df.groupBy(*keys).agg(
        F.sum(count_col).alias("n_values"),
        F.min(observed_value).alias("lowest"),
        ((lower_median.cast("double") + upper_median) / 2).alias("median"),
        F.max(observed_value).alias("highest"),
        *aggregates,
    )
