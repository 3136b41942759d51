"""Streaming readers for raw datasets, and stream deduplication."""

import hashlib
import math
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    input_file_name,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from curvewatch.sources.files import StoragePath
from curvewatch.sources.inventory import fingerprint, list_files, table_files
from curvewatch.sources.readers import (
    FILE_FORMATS,
    READ_OPTIONS,
    missing_columns_message,
    build_missing_column_checks,
    conform_to_schema,
    locate_dataset,
    read_dataset,
)
from curvewatch.sources.schemas import Dataset

DEFAULT_BATCHES = 3
# Prefix of the error a task raises when an input file is missing a column.
SCHEMA_ERROR_PREFIX = "Unsound input: "
_MIN_ROWS_PER_FILE = 50_000
# Caps batch size so an interruption loses little work. A large backlog takes more batches than requested.
_MAX_FILES_PER_CORE = 8


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    staging_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a dataset with its declared schema, processing existing files in about ``batches`` micro-batches.

    Directories, including empty ones, and catalog tables are streamed in place. The file source cannot monitor
    or divide a single file, so one is first split into several files under ``staging_dir``. If a new file in a
    directory is missing a column, the stream fails before that batch is written.
    """
    source, source_format = locate_dataset(spark, data_dir, dataset)
    if source_format not in FILE_FORMATS:
        df = read_dataset(spark, data_dir, dataset)
        if df.isStreaming:
            return df
        if source_format == "frame" or spark.catalog.getTable(source).tableType not in (
            "MANAGED",
            "EXTERNAL",
        ):
            raise ValueError(
                f"{source} is neither a stream nor a stored table, so nothing can arrive in it"
            )
        files = table_files(spark, source)
        reader = _create_rate_limited_reader(
            spark, 0 if files is None else files.count(), batches
        )
        return conform_to_schema(reader.table(source), dataset.schema, source)

    input_path, schema, checks = StoragePath(spark, source), dataset.schema, {}
    if input_path.is_folder():
        if input_path.first_file():
            # Validate the existing files and infer the stored column types and order from them.
            read_dataset(spark, data_dir, dataset)
            if source_format != "json":
                schema = spark.read.load(
                    source, source_format, **READ_OPTIONS[source_format]
                ).schema
        marked_schema, checks = build_missing_column_checks(schema, dataset)
        schema, checked_columns = (
            (marked_schema, dataset.schema.names)
            if source_format == "parquet"
            else (schema, dataset.required)
        )
        checks = {
            name: check
            for name, check in checks.items()
            if name.lower() in checked_columns
        }
    else:
        input_path = StoragePath(spark, f"{staging_dir}/split/{dataset.name}")
        source_format = "parquet"
        _split_into_files(
            read_dataset(spark, data_dir, dataset),
            fingerprint(list_files(spark, source)),
            input_path,
            batches,
        )
    reader = _create_rate_limited_reader(
        spark,
        input_path.count_files(at_most=batches * _get_max_files_per_trigger(spark)),
        batches,
    )
    stream_df = reader.load(
        str(input_path), source_format, schema, **READ_OPTIONS[source_format]
    )
    return conform_to_schema(
        _fail_on_invalid_rows(stream_df, checks) if checks else stream_df,
        dataset.schema,
        source,
    )


def _fail_on_invalid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Fail if a missing-column check matches. ``input_file_name`` blocks predicate pushdown, so every row is checked."""
    schema_error = raise_error(
        concat(
            lit(SCHEMA_ERROR_PREFIX), missing_columns_message(input_file_name(), checks)
        )
    )
    return df.filter(when(reduce(or_, checks.values()), schema_error).otherwise(True))


def _get_max_files_per_trigger(spark: SparkSession) -> int:
    return _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism


def _create_rate_limited_reader(
    spark: SparkSession, n_files: int, batches: int
) -> DataStreamReader:
    max_files = _get_max_files_per_trigger(spark)
    return spark.readStream.option(
        "maxFilesPerTrigger", min(math.ceil(n_files / batches), max_files) or max_files
    )


def _split_into_files(
    df: DataFrame, source_fingerprint: str, target_dir: StoragePath, batches: int
) -> None:
    """Split a source file into smaller files, once per fingerprint. Repeating a split only adds duplicates."""
    marker_file = (
        target_dir / f"_{hashlib.sha256(source_fingerprint.encode()).hexdigest()}"
    )
    if marker_file.exists():
        return
    rows_per_batch = math.ceil(df.count() / batches)
    files_per_batch = max(
        1,
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            rows_per_batch // _MIN_ROWS_PER_FILE,
        ),
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(str(target_dir), mode="append")
    marker_file.create_text(source_fingerprint)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, dropping duplicates within and across micro-batches.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. This aggregation, which must
    run in update mode, combines them map-side. A row is new if it has appeared in only one batch. Batches are
    identified by ``current_timestamp``, which is constant within a batch and stable across replays.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
