"""Read raw datasets from files, a catalog or DataFrames and enforce their declared schemas.

Every job takes a ``data_dir``. It is either a directory containing ``<dataset>.parquet``, ``.csv`` or ``.json``
(each a file or a directory of files), ``catalog:<database>`` for tables named after the datasets (``catalog:``
alone resolves temporary views), or a mapping from dataset names to DataFrames.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, expr, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from curvewatch.functions.parsing import text_to_type
from curvewatch.sources.files import StoragePath
from curvewatch.sources.inventory import (
    files_fingerprint,
    fingerprint,
    is_from_added_file,
    list_files,
    table_files,
)
from curvewatch.sources.schemas import Dataset

CATALOG_PREFIX = "catalog:"
VERIFY_SETTING = "spark.curvewatch.verifyInputs"
# With ``enforceSchema`` disabled, every CSV file's header must match the columns being read.
READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
FILE_FORMATS = tuple(READ_OPTIONS)

# Per-type SQL literals that mark a missing column. Each is far outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent column'",
    "int": "-2147483011",
    "bigint": "-9223372036854775011",
    "double": "-1.7011E308",
    "date": "DATE '9999-11-11'",
    "array<date>": "ARRAY(DATE '9999-11-11')",
}


class SchemaError(ValueError):
    """Raised when an input is missing a column declared in its schema."""


def locate_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> tuple[str, str]:
    """Return a dataset's location and format. The format is one of ``FILE_FORMATS``, ``table`` or ``frame``."""
    if isinstance(data_dir, Mapping):
        if dataset.name not in data_dir:
            raise FileNotFoundError(
                f"The input holds no {dataset.name}, only: {', '.join(data_dir)}"
            )
        return dataset.name, "frame"
    data_dir = str(data_dir)
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir.removeprefix(CATALOG_PREFIX)
        return (f"{database}.{dataset.name}" if database else dataset.name), "table"
    for file_format in FILE_FORMATS:
        path = f"{data_dir.rstrip('/')}/{dataset.name}.{file_format}"
        if StoragePath(spark, path).exists():
            return path, file_format
    raise FileNotFoundError(
        f"{data_dir} holds no {dataset.name} as {', '.join(FILE_FORMATS)}"
    )


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a raw dataset with exactly its declared columns.

    Raises ``SchemaError`` if any file is missing a column, which Spark would otherwise fill with nulls.
    A JSON document may omit any field that is not required.
    """
    source, source_format = locate_dataset(spark, data_dir, dataset)
    if source_format == "parquet" and not dataset.sparse:
        return _read_parquet(spark, source, dataset)
    if source_format == "parquet":
        df = read_raw_files(spark, source, source_format)
        if StoragePath(spark, source).is_folder():
            _validate_essential_columns(df, source, dataset)
    elif source_format == "frame":
        df = data_dir[source]
    elif source_format == "table":
        df = spark.table(source)
    elif source_format == "csv":
        df = spark.read.csv(source, **READ_OPTIONS["csv"])
    else:
        df = spark.read.json(source, dataset.schema, **READ_OPTIONS["json"])
        _raise_if_columns_missing(df, {name: isnull(name) for name in dataset.required})
        _raise_if_json_fields_missing(df, dataset.essential)
    present = {name.lower() for name in df.columns}
    missing = {name: lit(None) for name in dataset.optional if name not in present}
    return conform_to_schema(
        df.withColumns(missing) if missing else df, dataset.schema, source
    )


def read_raw_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read Parquet files with schema merging, or any other format as lines of text."""
    return spark.read.load(
        path,
        "parquet" if file_format == "parquet" else "text",
        mergeSchema=True,
        **options,
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Return a fingerprint of a dataset's files, used to detect stale results.

    It covers each file's path, size and modification time. If files can change without affecting that metadata, set
    ``VERIFY_SETTING`` to ``true`` to fingerprint the rows instead, at the cost of a scan. Changes to a DataFrame, a
    view or a table that is not file-backed cannot be detected, so these get a new fingerprint on every call.
    """
    source, source_format = locate_dataset(spark, data_dir, dataset)
    verify = _is_verification_enabled(spark)
    if source_format in FILE_FORMATS and verify:
        return fingerprint(read_raw_files(spark, source, source_format))
    if source_format in FILE_FORMATS:
        return files_fingerprint(list_files(spark, source))
    files = table_files(spark, source) if source_format == "table" else None
    return (
        uuid.uuid4().hex
        if files is None
        else fingerprint(spark.table(source) if verify else files)
    )


def read_added_rows(
    spark: SparkSession, data_dir: str, dataset: Dataset, since: str | None
) -> DataFrame | None:
    """Read the files added since a ``dataset_fingerprint``, or return None if anything else may have changed."""
    source, source_format = locate_dataset(spark, data_dir, dataset)
    if (
        not since
        or source_format not in FILE_FORMATS
        or _is_verification_enabled(spark)
    ):
        return None
    is_added = is_from_added_file(list_files(spark, source), since)
    return (
        None
        if is_added is None
        else read_dataset(spark, data_dir, dataset).where(is_added)
    )


def _is_verification_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(VERIFY_SETTING, "false").lower() == "true"


def _read_parquet(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a Parquet dataset, taking column types from one footer to avoid a schema inference job.

    For a directory, the remaining files are then validated on the executors.
    """
    location = StoragePath(spark, path)
    is_folder = location.is_folder()
    sample = location.first_file() if is_folder else location
    footer_types = _read_footer_types(sample)
    schema_matches = not footer_types or all(
        footer_types.get(field.name) == to_arrow_type(field.dataType)
        for field in dataset.schema
    )
    df = (spark.read.schema(dataset.schema) if schema_matches else spark.read).parquet(
        path
    )
    if footer_types and is_folder:
        # Partition columns are encoded in directory names rather than stored in the files.
        data_columns = [
            name
            for name in dataset.schema.names
            if f"/{name}=" not in str(sample).lower()
        ]
        _validate_file_columns(
            spark,
            path,
            [field for field in df.schema if field.name.lower() in data_columns],
            dataset,
        )
    return df if schema_matches else conform_to_schema(df, dataset.schema, path)


def _read_footer_types(file: StoragePath | None) -> dict[str, pa.DataType]:
    trailer = file.read_bytes(last=8) if file else b""
    if not trailer.endswith(b"PAR1"):
        return {}
    footer = file.read_bytes(last=int.from_bytes(trailer[:4], "little") + len(trailer))
    return {
        field.name.lower(): field.type
        for field in pq.read_schema(pa.BufferReader(footer))
    }


def build_missing_column_checks(
    fields: Sequence[StructField], dataset: Dataset
) -> tuple[StructType, dict[str, Column]]:
    """Return a Parquet read schema and per-column predicates that match rows from files missing that column.

    A missing required column reads as null. Other missing columns default to a sentinel that no real row contains.
    """
    schema, checks = StructType(), {}
    for field in fields:
        is_required = field.name.lower() in dataset.required
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        has_default = sentinel and not is_required
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinel} if has_default else None,
        )
        if has_default or is_required:
            checks[field.name] = (
                col(field.name) == expr(sentinel) if has_default else isnull(field.name)
            )
    return schema, checks


def missing_columns_message(file: Column, checks: Mapping[str, Column]) -> Column:
    """Build an error message naming a row's source file and the columns that ``checks`` flags as missing."""
    names = concat_ws(
        ", ", *[when(is_missing, name) for name, is_missing in checks.items()]
    )
    return concat(
        file, lit(" lacks the column(s) "), names, lit(", in some or all of its rows")
    )


def _validate_file_columns(
    spark: SparkSession, path: str, fields: Sequence[StructField], dataset: Dataset
) -> None:
    """Check each Parquet file for missing columns. Footer statistics let Spark skip the rows of valid files."""
    schema, checks = build_missing_column_checks(fields, dataset)
    if checks:
        _raise_if_columns_missing(spark.read.schema(schema).parquet(path), checks)


def _validate_essential_columns(df: DataFrame, path: str, dataset: Dataset) -> None:
    """Check each Parquet file for missing essential columns.

    Footers may omit min/max statistics for long strings but still record null counts, so check for nulls first.
    If there are none, no column can be missing.
    """
    essential = [
        field for field in df.schema if field.name.lower() in dataset.essential
    ]
    if (
        essential
        and not df.where(
            reduce(or_, [isnull(field.name) for field in essential])
        ).isEmpty()
    ):
        _validate_file_columns(df.sparkSession, path, essential, dataset)


def _raise_if_json_fields_missing(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``SchemaError`` if a field is null in every document of a file, since JSON files declare no schema."""
    if names:
        counts_by_file = df.groupBy("_metadata.file_path").agg(
            *[count(name).alias(name) for name in names]
        )
        _raise_if_columns_missing(
            counts_by_file, {name: col(name) == 0 for name in names}, "file_path"
        )


def _raise_if_columns_missing(
    df: DataFrame,
    checks: Mapping[str, Column],
    file_column: str = "_metadata.file_path",
) -> None:
    """Raise ``SchemaError`` if any row matches one of the per-column predicates in ``checks``."""
    violations = df.where(reduce(or_, checks.values(), lit(False)))
    if message := violations.agg(
        F.min(missing_columns_message(col(file_column), checks))
    ).first()[0]:
        raise SchemaError(message)


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast them to their declared types.

    Timestamps without a time zone are interpreted as UTC.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    missing = [name for name in schema.names if name.lower() not in actual_fields]
    if missing:
        raise SchemaError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    return df.select(
        *[
            _cast_to_declared_type(actual_fields[field.name.lower()], field).alias(
                field.name
            )
            for field in schema
        ]
    )


def _cast_to_declared_type(actual: StructField, declared: StructField) -> Column:
    column = col(actual.name)
    if isinstance(actual.dataType, StringType) and not isinstance(
        declared.dataType, StringType
    ):
        return text_to_type(column, declared.dataType)
    if isinstance(actual.dataType, TimestampNTZType) and isinstance(
        declared.dataType, TimestampType
    ):
        column = concat(column.cast("string"), lit("Z"))
    return column.cast(declared.dataType)
