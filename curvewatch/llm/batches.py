"""Pass text columns to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curvewatch.llm.columns import null_to_empty

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 2 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``ARROW_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, ARROW_BYTES)


def map_texts(
    func: Callable[[bytes], object], text_col: str, result_type: DataType
) -> Column:
    """Apply a function to the UTF-8 bytes of every text, in Arrow batches."""
    limit_arrow_batches(SparkSession.active())
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(data) for data in texts.to_pylist()], arrow_type)

    return map_batch(null_to_empty(text_col).cast("binary"))


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total ``row_sizes``, excluding each slice's last row, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // limit, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)
