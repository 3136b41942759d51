"""Shuffles whose partition count scales with the input size.

Spark coalesces small shuffle partitions but does not split those of an aggregation or a window, so they grow
with the input until they spill. Inputs that fit comfortably in the session's partitions are left to Spark, as are
bucketed tables, which were already partitioned on write.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat_ws,
    inline,
    lit,
    replace,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from curvewatch.session import temporary_settings

Encoder = Callable[[pa.Table], pa.Table]

ROWS_PER_TASK_SETTING = "spark.curvewatch.rowsPerTask"
ROWS_PER_TASK = 400_000

# A low estimate for daily metrics in Parquet. Wider rows only result in fewer rows per task.
STORED_BYTES_PER_ROW = 5

# To exceed this limit, raise ``spark.sql.shuffle.partitions``.
_MAX_TASKS = 20_000
_PACKED_STRINGS_COLUMN = "_texts"


def estimate_shuffle_partitions(df: DataFrame, n_rows: int | None = None) -> int | None:
    """Return the number of shuffle partitions needed for a large input, or None for a small one.

    If ``n_rows`` is omitted, it is estimated from the source table sizes without scanning any data.
    """
    spark = df.sparkSession
    n_rows = (
        _estimate_input_bytes(df) // STORED_BYTES_PER_ROW if n_rows is None else n_rows
    )
    required_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_small = required_partitions <= min(
        configured_partitions, spark.sparkContext.defaultParallelism
    )
    return (
        None
        if is_small
        else min(required_partitions, max(configured_partitions, _MAX_TASKS))
    )


def reserve_lookup_memory(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily halve the rows per task to leave memory for up to one lookup value per row."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return temporary_settings(
        spark, {ROWS_PER_TASK_SETTING: str(math.ceil(rows_per_task / 2))}
    )


def repartition_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large input by its join keys, assuming few rows per key."""
    n_partitions = estimate_shuffle_partitions(df)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def colocate_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition a large input by ``keys`` in one packed shuffle that downstream aggregations and windows reuse.

    Duplicates within a batch are dropped map-side, so use this only where duplicates do not affect the result.
    Each key's remaining rows in the batch are shuffled as one row of arrays, with string columns concatenated.
    Nested columns are not supported, and there must be at least one non-key column.
    """
    n_partitions = estimate_shuffle_partitions(df, n_rows)
    return (
        _packed_shuffle(df, keys, n_partitions, distinct=False) if n_partitions else df
    )


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns, leaving a large input partitioned by ``keys`` as ``colocate_by_keys`` does."""
    n_partitions = estimate_shuffle_partitions(df)
    return (
        _packed_shuffle(df, keys, n_partitions, distinct=True)
        if n_partitions
        else df.distinct()
    )


def distinct_encoded(
    df: DataFrame, keys: Sequence[str], n_partitions: int, encode: Encoder
) -> DataFrame:
    """Shrink each batch of a large input with ``encode``, then pack and deduplicate it as ``distinct_by`` does."""
    encoded_schema = from_arrow_schema(
        encode(to_arrow_schema(df.schema).empty_table()).schema
    )
    return _shuffle_in_arrays(df, keys, n_partitions, encoded_schema, encode).distinct()


def encode_strings(*cols: Column | str) -> Column:
    """Reversibly encode string columns as one escaped, comma-delimited string, with a bare ``%`` for null."""
    escaped = [
        replace(replace(col, lit("%"), lit("%p")), lit(","), lit("%c")) for col in cols
    ]
    return concat_ws(",", *[coalesce(col, lit("%")) for col in escaped])


def _packed_shuffle(
    df: DataFrame, keys: Sequence[str], n_partitions: int, distinct: bool
) -> DataFrame:
    string_cols = [
        field.name
        for field in df.schema
        if field.name not in keys and field.dataType == StringType()
    ]
    encoded = (
        df.withColumn(_PACKED_STRINGS_COLUMN, encode_strings(*string_cols)).drop(
            *string_cols
        )
        if len(string_cols) > 1
        else df
    )
    shuffled = _shuffle_in_arrays(encoded, keys, n_partitions, encoded.schema)
    if distinct:
        shuffled = shuffled.distinct()
    if _PACKED_STRINGS_COLUMN in encoded.columns:
        decoded = {
            name: _unescape_string(F.col(_PACKED_STRINGS_COLUMN)[i])
            for i, name in enumerate(string_cols)
        }
        shuffled = shuffled.withColumn(
            _PACKED_STRINGS_COLUMN, split(_PACKED_STRINGS_COLUMN, ",")
        ).withColumns(decoded)
    return shuffled.select(*df.columns)


def _shuffle_in_arrays(
    df: DataFrame,
    keys: Sequence[str],
    n_partitions: int,
    schema: StructType,
    encode: Encoder | None = None,
) -> DataFrame:
    value_cols = [name for name in schema.names if name not in keys]
    array_fields = [
        StructField(name, ArrayType(schema[name].dataType)) for name in value_cols
    ]
    packed_schema = StructType(
        [*[schema[key] for key in keys], *array_fields]
    ).toNullable()
    packed = df.mapInArrow(
        partial(_pack, keys=list(keys), values=value_cols, encode=encode), packed_schema
    )
    return packed.repartition(n_partitions, *keys).select(
        *keys, inline(arrays_zip(*value_cols))
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            table = leaf.catalogTable()
            size_bytes = leaf.relation().sizeInBytes()
            is_bucketed = table.isDefined() and table.get().bucketSpec().isDefined()
            # Sources of unknown size report Long.MaxValue.
            total_bytes += (
                0 if is_bucketed or size_bytes == (1 << 63) - 1 else size_bytes
            )
    return total_bytes


def _pack(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    values: list[str],
    encode: Encoder | None,
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.table, batches):
        deduplicated = (
            (encode(batch) if encode else batch)
            .group_by(keys + values, use_threads=False)
            .aggregate([])
        )
        packed = deduplicated.group_by(keys, use_threads=False).aggregate(
            [(name, "list") for name in values]
        )
        yield from packed.select(
            keys + [f"{name}_list" for name in values]
        ).rename_columns(keys + values).to_batches()


def _unescape_string(col: Column) -> Column:
    return when(
        col != "%", replace(replace(col, lit("%c"), lit(",")), lit("%p"), lit("%"))
    )
