"""Text dataset definitions and the training/held-out document split."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from curvewatch.sources.schemas import Dataset, schema_of


def _nullable_dataset(
    name: str, optional: tuple[str, ...] = (), **columns: DataType
) -> Dataset:
    """Define a dataset whose columns are all nullable.

    Non-optional columns must still be present, because a missing column would silently be read as all nulls.
    """
    required_columns = tuple(column for column in columns if column not in optional)
    return Dataset(
        name,
        schema_of(**columns),
        sparse=True,
        essential=required_columns,
        optional=optional,
    )


DOCUMENTS = _nullable_dataset(
    "documents",
    optional=("lang", "source", "n_chars"),
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
# Data mixing requires source metadata in at least some of the input files.
SOURCED_DOCUMENTS = replace(DOCUMENTS, optional=("n_chars",))
LABELS = _nullable_dataset("labels", doc_id=LongType(), quality=IntegerType())
PAGES = _nullable_dataset("pages", page_id=LongType(), url=StringType())
CONVERSATIONS = _nullable_dataset(
    "conversations",
    conv_id=LongType(),
    turn=LongType(),
    role=StringType(),
    text=StringType(),
)

HELD_OUT_FOLD = 2


def is_held_out(id_col: str, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id, cast to a string, maps to the held-out fold. False for null ids."""
    fold = crc32(col(id_col).cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(HELD_OUT_FOLD)
