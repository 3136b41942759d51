"""Load each raw dataset into a typed table. Every loader returns the rows as they were written.

Alongside its table, each loader writes per-column counts of missing-value representations, observed during the write.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from curvewatch.operators.partitioning import distinct_by
from curvewatch.operators.reshape import union_by_name
from curvewatch.sources.cases import (
    CASE_COLUMNS,
    LOCATION_KEY,
    clean_columns,
    read_cases,
)
from curvewatch.sources.documents import parse_documents, read_document_lines
from curvewatch.sources.measures import (
    is_valid_interval,
    read_measures,
    typed_measure_columns,
)
from curvewatch.sources.missing_values import (
    RAW_VALUES_COLUMN,
    MissingValueObserver,
    spellings,
)
from curvewatch.sources.mobility import (
    AREA_DAY_KEY,
    SUB_REGIONS,
    area_level,
    distinct_reports,
    raw_value,
    read_mobility,
)
from curvewatch.sources.quarantine import TableWithQuarantine
from curvewatch.sources.releases import (
    RECORD_SCHEMA,
    parse_release_lines,
    read_release_lines,
)
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import store
from curvewatch.sources.workspace import resolve_output_root


def load_case_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``cases`` table: one typed row per location and date, with missing values normalized to null."""
    raw_values = spellings({name: col(name) for name in CASE_COLUMNS})
    df = distinct_by(read_cases(spark, data_dir), LOCATION_KEY).select(
        *clean_columns(*CASE_COLUMNS), raw_values
    )
    return _store_with_metrics(df, output_dir, "cases")


def load_mobility_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``mobility`` table: deduplicated, typed rows with short column names and a ``level`` column.

    The table is partitioned by level because most queries read only the national rows.
    """
    category_values = {category: raw_value(category) for category in CATEGORIES}
    empty_markers = {name: when(col(f"{name}_was_empty"), "") for name in SUB_REGIONS}
    raw_values = spellings(
        {name: col(name) for name in AREA_DAY_KEY} | empty_markers | category_values
    )
    deduplicated = distinct_reports(read_mobility(spark, data_dir))
    df = deduplicated.select(
        *AREA_DAY_KEY, area_level().alias("level"), *CATEGORIES, raw_values
    )
    return _store_with_metrics(df, output_dir, "mobility", partition_by=["level"])


def load_response_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``measures`` table of date intervals, and return every input row with its ``status``.

    ``open`` and ``closed`` intervals are accepted. ``bad_start``, ``bad_end`` and ``inverted`` intervals are
    quarantined.
    """
    measures = read_measures(spark, data_dir)
    raw_values = spellings({name: col(name) for name in measures.columns})
    df = measures.select(
        *typed_measure_columns(),
        struct("date_start", "date_end").alias("raw"),
        raw_values,
    )
    return _store_with_quarantine(df, is_valid_interval(), output_dir, "measures")


def load_case_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON export into the typed ``case_documents`` table, and return every line with its ``status``.

    Lines that are not a single JSON object, or lack a location or a valid timestamp, are quarantined.
    """
    parsed = parse_documents(read_document_lines(spark, data_dir))
    return _store_lines(parsed, ["line_id"], CASE_COLUMNS, output_dir, "case_documents")


def load_mobility_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV releases into the typed ``mobility_releases`` table, and return every record with its ``status``.

    Lines that do not have exactly ten well-formed fields, or lack a country or a valid date, are quarantined.
    """
    parsed = parse_release_lines(read_release_lines(spark, data_dir))
    return _store_lines(
        parsed,
        ["line_id", "release_date"],
        list(RECORD_SCHEMA),
        output_dir,
        "mobility_releases",
    )


def load_with_missing_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all five loaders, and return the counts of each missing-value representation per table and column.

    Counts include rejected rows and any duplicates the table retains; a malformed line counts as all nulls.
    An increase in ``n_unreadable`` usually means that a publisher has changed a format.
    """
    root = resolve_output_root(spark, output_dir)
    loaders = {
        "cases": load_case_reports,
        "measures": load_response_measures,
        "mobility": load_mobility_reports,
        "case_documents": load_case_documents,
        "mobility_releases": load_mobility_csv,
    }
    for load in loaders.values():
        load(spark, data_dir, root)
    return union_by_name(
        *[MissingValueObserver(spark, root, table).read() for table in loaders]
    )


def _store_with_metrics(
    df: DataFrame,
    output_dir: str | None,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    root = resolve_output_root(df.sparkSession, output_dir)
    with MissingValueObserver(df.sparkSession, root, table_name).watching(
        df
    ) as observed:
        return store(observed, root, table_name, partition_by=partition_by)


def _store_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    output_dir: str | None,
    table_name: str,
    only_if_accepted: Sequence[str] = (),
) -> DataFrame:
    root = resolve_output_root(df.sparkSession, output_dir)
    table = TableWithQuarantine(df.sparkSession, f"{root}/{table_name}")
    with MissingValueObserver(df.sparkSession, root, table_name).watching(
        df
    ) as observed:
        table.replace(
            observed.withColumns(
                {field: when(is_valid, col(field)) for field in only_if_accepted}
            ),
            is_valid,
        )
    return table.outcomes()


def _store_lines(
    parsed: DataFrame,
    lineage_columns: Sequence[str],
    fields: Sequence[str],
    output_dir: str | None,
    table_name: str,
) -> DataFrame:
    df = parsed.select(
        *lineage_columns,
        "status",
        *fields,
        struct("body").alias("raw"),
        RAW_VALUES_COLUMN,
    )
    return _store_with_quarantine(
        df, col("status") == "ok", output_dir, table_name, only_if_accepted=fields
    )
