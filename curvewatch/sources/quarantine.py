"""A typed table with a quarantine partition for rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curvewatch.sources.stored import TransactionalTable


class TableWithQuarantine:
    """Stores accepted and rejected rows in the partitions ``destination=table`` and ``destination=quarantine``.

    A single write populates both, so the input is parsed once and the partitions are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stored = TransactionalTable(spark, path, partition_by=["destination"])

    def replace(self, rows: DataFrame, is_valid: Column) -> None:
        """Overwrite the table, quarantining rows that fail ``is_valid``. Only those rows keep their ``raw`` struct."""
        destination = when(is_valid, "table").otherwise("quarantine")
        self._stored.replace(
            rows.withColumns(
                {"raw": when(~is_valid, col("raw")), "destination": destination}
            )
        )

    def accepted(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        return (
            self._stored.read()
            .filter(col("destination") == "table")
            .drop("raw", "destination")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows, with their original text in the ``raw`` struct."""
        return (
            self._stored.read()
            .filter(col("destination") == "quarantine")
            .drop("destination")
        )

    def all_rows(self) -> DataFrame:
        """Return all rows. The ``raw`` struct is populated only for rejected rows."""
        return self._stored.read().drop("destination")

    def outcomes(self) -> DataFrame:
        """Return the typed columns of both accepted and rejected rows."""
        return self.all_rows().drop("raw")
