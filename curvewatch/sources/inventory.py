"""Input file metadata as DataFrames, without reading file contents. File listings are never collected to Python."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, timestamp_micros, unix_micros

from curvewatch.functions.digests import compute_rows_digest

FILE_METADATA_COLUMNS = ("path", "n_bytes", "modified_at")


def file_metadata_columns() -> list[Column]:
    """Return the ``FILE_METADATA_COLUMNS`` expressions for each scanned row's source file."""
    fields = ("file_path", "file_size", "file_modification_time")
    return [
        col("_metadata")[field].alias(name)
        for field, name in zip(fields, FILE_METADATA_COLUMNS)
    ]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return metadata for every file at or under ``path``, skipping hidden and empty files, which hold no data."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(file_metadata_columns())
    )
    # Coalesce because Spark plans tasks by file size, even though no file is opened.
    return files_df.coalesce(spark.sparkContext.defaultParallelism)


def table_files(spark: SparkSession, table: str) -> DataFrame | None:
    """Return a catalog table's file metadata across all partition locations, or None for a view or non-file source."""
    if spark.catalog.getTable(table).tableType not in ("MANAGED", "EXTERNAL"):
        return None
    spark.catalog.refreshTable(table)
    try:
        return spark.table(table).select(file_metadata_columns()).distinct()
    except AnalysisException:
        return None


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent digest that changes if any row is added, removed, duplicated or modified."""
    return df.agg(compute_rows_digest(*[f"`{name}`" for name in df.columns])).first()[0]


def files_fingerprint(files_df: DataFrame) -> str:
    """Return the files' ``fingerprint``, followed by ``@`` and their latest modification time in epoch microseconds."""
    return files_df.agg(
        concat_ws(
            "@",
            compute_rows_digest(*FILE_METADATA_COLUMNS),
            unix_micros(F.max("modified_at")),
        )
    ).first()[0]


def is_from_added_file(files_df: DataFrame, previous_fingerprint: str) -> Column | None:
    """Return a predicate that selects scanned rows from files added since ``previous_fingerprint``.

    Return None unless all previously fingerprinted files are unchanged and every added file is newer than them.
    """
    _, _, micros = previous_fingerprint.partition("@")
    if not micros:
        return None
    high_watermark = timestamp_micros(lit(int(micros)))
    is_unchanged = (
        files_fingerprint(files_df.filter(col("modified_at") <= high_watermark))
        == previous_fingerprint
    )
    return (
        col("_metadata.file_modification_time") > high_watermark
        if is_unchanged
        else None
    )
