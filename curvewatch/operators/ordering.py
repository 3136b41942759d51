"""Global row numbering without the single-task bottleneck of an unpartitioned window.

Rows are range-partitioned and checkpointed, so executor loss cannot change the partition boundaries. Each
partition is numbered independently and offset by the row count of the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from curvewatch.operators.partitioning import estimate_shuffle_partitions
from curvewatch.sources.workspace import checkpoint

# ``monotonically_increasing_id`` stores a row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    sorted_df = (
        df.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(*order_by)
        if n_partitions
        else df.orderBy(*order_by)
    )
    indexed = checkpoint(sorted_df.withColumn("_serial", monotonically_increasing_id()))
    return indexed.withColumn(
        "_range", shiftright("_serial", _POSITION_BITS).cast("int")
    )


def _partition_offsets(partitioned: DataFrame, *measures: Column) -> Iterator[Column]:
    """Yield each measure's sum over preceding partitions. Collects one row per partition, in a single pass."""
    totals = dict(
        partitioned.groupBy("_range").agg(array(*map(F.sum, measures))).collect()
    )
    ordered_totals = [
        totals.get(index, [0] * len(measures))
        for index in range(max(totals, default=0))
    ]
    for measure_index in range(len(measures)):
        offsets = accumulate(
            (sums[measure_index] for sums in ordered_totals), initial=0
        )
        yield get(
            expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
        )


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result is sorted by them across and within partitions.

    If given, ``n_rows`` determines the partition count. Sampling the range boundaries costs one extra scan.
    """
    partitioned = _range_partition(
        df, order_by, estimate_shuffle_partitions(df, n_rows or 0)
    )
    position = col("_serial").bitwiseAND((1 << _POSITION_BITS) - 1)
    [offset] = _partition_offsets(partitioned, lit(1))
    return partitioned.select(*df.columns, (offset + position + 1).alias(output_col))


def add_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a column per measure with its sum over all preceding rows. Measures must be non-null integers."""
    partitioned = _range_partition(df, order_by)
    window = Window.partitionBy("_range").orderBy("_serial")
    prefix_sums = [
        (offset + F.sum(measure).over(window) - measure).alias(name)
        for (name, measure), offset in zip(
            measures.items(), _partition_offsets(partitioned, *measures.values())
        )
    ]
    return partitioned.select(*df.columns, *prefix_sums)


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    lead_cols: Mapping[str, str],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows from 1 and add next-row values; ``lead_cols`` maps source to output column names.

    Rows of ``hot_keys`` (from ``find_hot_keys``) are numbered across many tasks; all others use a window.
    """

    def number_with_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        leads = {
            target: lead(source).over(window) for source, target in lead_cols.items()
        }
        return subset.withColumns({output_col: row_number().over(window), **leads})

    if hot_keys is None:
        return number_with_window(df)
    indexed = add_global_row_number(
        df.join(hot_keys, list(keys), "left_semi"), [*keys, *order_by], "_place"
    )
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    key_offsets = indexed.groupBy(*keys).agg(F.min("_place").alias("_first"))
    next_rows = indexed.select(
        *keys,
        (col("_place") - 1).alias("_place"),
        *[col(source).alias(target) for source, target in lead_cols.items()],
    )
    numbered = (
        indexed.join(broadcast(key_offsets), list(keys))
        .join(next_rows, [*keys, "_place"], "left")
        .withColumn(output_col, (col("_place") - col("_first") + 1).cast("int"))
    )
    return number_with_window(df.join(hot_keys, list(keys), "left_anti")).unionByName(
        numbered.drop("_place", "_first")
    )
