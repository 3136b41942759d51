"""Maintain an inventory of input files and detect changes since the previous run."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    to_json,
    unix_seconds,
    when,
)

from curvewatch.functions.digests import compute_rows_digest
from curvewatch.operators.reshape import union_by_name
from curvewatch.sources.inventory import (
    FILE_METADATA_COLUMNS,
    file_metadata_columns,
    list_files,
)
from curvewatch.sources.readers import FILE_FORMATS, locate_dataset, read_raw_files
from curvewatch.sources.schemas import DATASETS, Dataset
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import checkpoint, resolve_output_path

_CONTENT_COLUMNS = ("n_rows", "digest")
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    **dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ),
}


def take_file_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] = tuple(DATASETS),
    verify: bool = False,
) -> DataFrame:
    """Record the size, row count and checksum of each input file, with its ``status`` since the last inventory.

    A file is ``added``, ``removed``, ``unchanged``, ``replaced`` (different rows) or ``rewritten`` (same rows).
    Only files at least as recent as the oldest one with a changed size or modification time are scanned.
    ``verify`` forces a full scan, which also detects replacements that preserve both size and modification time.
    """
    if not datasets or set(datasets) - set(DATASETS):
        raise ValueError(f"Choose datasets from: {', '.join(DATASETS)}")
    inventory_dir = resolve_output_path(spark, output_dir, "file_inventory")

    def update_inventory(name: str) -> DataFrame:
        table = TransactionalTable(spark, f"{inventory_dir}/{name}")
        previous = (
            table.read().filter(col("status") != "removed") if table.exists() else None
        )
        table.replace(
            _diff_inventory(spark, data_dir, DATASETS[name], previous, verify)
        )
        return table.read().select(
            "dataset", "file", "status", "n_bytes", *_CONTENT_COLUMNS
        )

    return union_by_name(*map(update_inventory, datasets))


def _diff_inventory(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    previous: DataFrame | None,
    verify: bool,
) -> DataFrame:
    source, file_format = locate_dataset(spark, data_dir, dataset)
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"An inventory needs a folder of files, but {source} is a {file_format}"
        )
    files = list_files(spark, source)
    if previous is None:
        previous = files.limit(0).withColumns(
            {"n_rows": lit(0).cast("long"), "digest": lit("")}
        )
    before = previous.select(
        "path", struct(*FILE_METADATA_COLUMNS, *_CONTENT_COLUMNS).alias("before")
    )
    metadata_matches = struct(*FILE_METADATA_COLUMNS).eqNullSafe(
        col("before").dropFields(*_CONTENT_COLUMNS)
    )
    compared = checkpoint(
        files.join(before, "path", "full").withColumn("looks_same", metadata_matches)
    )

    needs_scan = isnotnull("n_bytes") & (lit(verify) | ~col("looks_same"))
    min_mtime = (
        compared.filter(needs_scan).agg(F.min(unix_seconds("modified_at"))).first()[0]
    )
    content_stats = (
        previous.limit(0)
        if min_mtime is None
        else _contents(spark, source, file_format, min_mtime)
    )
    digest = when(needs_scan, coalesce("digest", lit("0"))).otherwise(
        col("before.digest")
    )
    status = (
        when(isnull("before"), "added")
        .when(isnull("n_bytes"), "removed")
        .when(digest != col("before.digest"), "replaced")
        .when(col("looks_same"), "unchanged")
        .otherwise("rewritten")
    )
    return compared.join(
        content_stats.select("path", *_CONTENT_COLUMNS), "path", "left"
    ).select(
        lit(dataset.name).alias("dataset"),
        regexp_extract(
            "path", rf".*/({dataset.name}\.{file_format}(?:/.*)?)\z", 1
        ).alias("file"),
        status.alias("status"),
        *FILE_METADATA_COLUMNS,
        when(needs_scan, coalesce("n_rows", lit(0)))
        .otherwise(col("before.n_rows"))
        .alias("n_rows"),
        digest.alias("digest"),
    )


def _contents(
    spark: SparkSession, source: str, file_format: str, min_mtime: int
) -> DataFrame:
    """Return the row count and checksum of each file modified at or after ``min_mtime`` (Unix seconds).

    Rows are hashed as JSON with nulls omitted, so columns present only in other files do not affect the checksum.
    """
    cutoff = datetime.datetime.fromtimestamp(min_mtime - 1, datetime.UTC)
    df = read_raw_files(
        spark,
        source,
        file_format,
        modifiedAfter=f"{cutoff:%Y-%m-%dT%H:%M:%S}",
        timeZone="UTC",
    )
    row_json = to_json(
        struct(*[f"`{name}`" for name in sorted(df.columns)]), _LOSSLESS_JSON_OPTIONS
    )
    serialized = df.select(*file_metadata_columns(), row_json.alias("row"))
    return serialized.groupBy("path").agg(
        count("*").alias("n_rows"), compute_rows_digest("row").alias("digest")
    )
