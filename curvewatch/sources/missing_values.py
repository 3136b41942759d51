"""Collect missing-value counts, broken down by raw representation, while a table is written."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, struct, when

from curvewatch.operators.reshape import stack
from curvewatch.sources.stored import TransactionalTable

_MISSING_TOKENS = {"n_empty": "", "n_na": "NA", "n_nan": "NaN"}
_MISSING_KINDS = ("n_null", *_MISSING_TOKENS, "n_unreadable")

RAW_VALUES_COLUMN = "spellings"


def spellings(raw_values: Mapping[str, Column]) -> Column:
    """Build the ``RAW_VALUES_COLUMN`` struct, which holds the raw value of each typed column.

    A raw value is only needed where the typed column is null.
    """
    return struct(
        *[value.cast("string").alias(name) for name, value in raw_values.items()]
    ).alias(RAW_VALUES_COLUMN)


class MissingValueObserver:
    """Observes a table write and saves its missing-value counts to ``missing_values/<table>``.

    Each null in a typed column is classified by its raw value: ``n_null``, ``n_empty``, ``n_na``, ``n_nan`` or,
    for any other value, ``n_unreadable``. The counts are collected as observed metrics to avoid a second scan.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        self._stored = TransactionalTable(spark, f"{root}/missing_values/{table}")
        self._table = table

    @contextmanager
    def watching(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` without ``RAW_VALUES_COLUMN``, then save the counts after the ``with`` block has written it.

        Call this after the last shuffle: Spark counts each final-stage task only once, even if it is retried.
        """
        names = df.schema[RAW_VALUES_COLUMN].dataType.names
        observation = Observation()
        encoded = df.withColumn(
            RAW_VALUES_COLUMN, array(*map(_missing_kind_index, names))
        )
        metrics = [
            F.count(
                when(col(RAW_VALUES_COLUMN)[column_index] == kind_index, True)
            ).alias(f"{name} {kind}")
            for column_index, name in enumerate(names)
            for kind_index, kind in enumerate(_MISSING_KINDS)
        ]
        yield encoded.observe(observation, F.count("*").alias("n_rows"), *metrics).drop(
            RAW_VALUES_COLUMN
        )
        counts = {
            metric: lit(count).cast("long") for metric, count in observation.get.items()
        }
        n_rows = {"n_rows": counts["n_rows"]}
        records = {
            name: n_rows | {kind: counts[f"{name} {kind}"] for kind in _MISSING_KINDS}
            for name in names
        }
        table = self._stored.spark.range(1, numPartitions=1).withColumn(
            "table_name", lit(self._table)
        )
        self._stored.replace(stack(table, ["table_name"], "column_name", records))

    def read(self) -> DataFrame:
        """Return the counts from the last completed load."""
        return self._stored.read()


def _missing_kind_index(name: str) -> Column:
    """Return the value's index in ``_MISSING_KINDS``, or -1 if it is not missing.

    Classifying up front reduces each of the many metrics to an integer comparison.
    """
    raw_value = col(RAW_VALUES_COLUMN)[name]
    kind_index = when(isnotnull(name), -1).when(
        raw_value.isNull(), _MISSING_KINDS.index("n_null")
    )
    for kind, token in _MISSING_TOKENS.items():
        kind_index = kind_index.when(raw_value == token, _MISSING_KINDS.index(kind))
    return kind_index.otherwise(_MISSING_KINDS.index("n_unreadable"))
