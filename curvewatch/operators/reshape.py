"""Operators for reshaping DataFrames: explode, unpivot and union."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import ArrayType


def explode_non_null(df: DataFrame, column: str) -> DataFrame:
    """Return one row per non-null element of an array column. A scalar is treated as a single-element array."""
    if isinstance(df.schema[column].dataType, ArrayType):
        df = df.withColumn(column, explode(column))
    return df.filter(col(column).isNotNull())


def _records(label_col: str, groups: Mapping[str, Mapping[str, Column]]) -> Column:
    records = [
        struct(
            lit(group).alias(label_col),
            *[value.alias(name) for name, value in values.items()]
        )
        for group, values in groups.items()
    ]
    return array(*records)


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot groups of columns into one row per group, with the group name in ``label_col``."""
    return df.select(*id_cols, inline(_records(label_col, groups)))


def aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return one row per key and group of aggregates, with the group name in ``label_col``.

    All groups are aggregated in wide format and then unpivoted, so the input is scanned and shuffled once.
    """
    wide_df = df.groupBy(*keys).agg(_records(label_col, groups).alias("_records"))
    return wide_df.select(*keys, inline("_records"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
