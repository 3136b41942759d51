"""Staging tables with a fixed schema that are populated incrementally and published on completion."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curvewatch.sources.files import StoragePath
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import resolve_output_path


class WorkTable:
    """A context manager that creates an empty staging table in the catalog.

    Spark validates every insert against the declared schema. If the block exits without an error, the staged
    rows replace the contents of the output table ``name``. Each run starts from a new empty table, so reruns
    never duplicate rows and a failed run leaves the previous contents intact.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str, columns: str
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(columns)
        self._stored = TransactionalTable(
            spark, resolve_output_path(spark, output_dir, name)
        )
        self._folder = self._stored.new_folder()
        self.catalog_name = f"{name}_{uuid.uuid4().hex}"

    def __enter__(self) -> "WorkTable":
        location = f"{self._stored.path}/{self._folder}"
        StoragePath(self._spark, location).make_folder()
        self._spark.catalog.createTable(
            self.catalog_name, location, "parquet", self._schema
        )
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        self._spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": self.catalog_name})
        if exc_type is None:
            self._stored.publish(self._folder, self._schema)

    def insert(self, df: DataFrame) -> None:
        """Insert rows, matching columns by position."""
        df.write.insertInto(self.catalog_name)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.write.saveAsTable(self.catalog_name, format="parquet", mode="append")

    def read(self) -> DataFrame:
        """Read the most recently published version."""
        return self._stored.read()
