"""Aggregate checksums for change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64


def compute_rows_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string that reflects values and duplicate counts.

    Hashes are summed because duplicate rows would cancel out under XOR. Spark's hash skips nulls, so a null
    indicator is also hashed for each column.
    """
    row_hash = xxhash64(
        *[expr for name in columns for expr in (isnull(name), col(name))]
    )
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
