"""Expose the loaded and updated tables as inputs to other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from curvewatch.operators.intervals import END, START
from curvewatch.operators.partitioning import estimate_shuffle_partitions
from curvewatch.plans.cases.bucketed import (
    get_bucketed_case_table,
    write_bucketed_cases,
)
from curvewatch.plans.loading.datasets import load_response_measures
from curvewatch.plans.loading.updates import (
    RevisedCases,
    merge_mobility_releases,
    upsert_case_revisions,
)
from curvewatch.sources.cases import read_cases
from curvewatch.sources.quarantine import TableWithQuarantine
from curvewatch.sources.schemas import (
    CASE_REPORTS,
    CATEGORIES,
    CATEGORY_SUFFIX,
    MOBILITY_REPORTS,
    RESPONSE_MEASURES,
)
from curvewatch.sources.stored import TransactionalTable

# Candidate tables for each dataset. Incrementally updated tables take precedence over one-time loads.
_TABLES = {
    CASE_REPORTS.name: ("current_cases", "cases"),
    RESPONSE_MEASURES.name: ("measures",),
    MOBILITY_REPORTS.name: ("current_mobility", "mobility"),
}


def update_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Load the three datasets into ``store_dir``, and apply any pending revisions and releases."""
    for update in (
        upsert_case_revisions,
        merge_mobility_releases,
        load_response_measures,
    ):
        update(spark, data_dir, store_dir)


def open_store(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """Return the tables in ``store_dir`` as a mapping that any job accepts as its ``data_dir``.

    Typed values replace the raw strings, so mobility rows that differ only in unparseable values count once.
    Cases are read from the copy written by ``bucket_stored_cases`` or ``compact_stored_cases``, unless it is stale.
    """
    tables = _stored_tables(spark, store_dir)
    bucketed = get_bucketed_case_table(spark, store_dir)
    inputs = {dataset: _read_as_input(table) for dataset, table in tables.items()}
    cases = tables.get(CASE_REPORTS.name)
    if bucketed.stored.exists() and (
        cases is None or bucketed.stored.manifest().origin == _table_version(cases)
    ):
        inputs[CASE_REPORTS.name] = bucketed.read()
    elif cases and (
        compacted := _compacted_cases_table(spark, store_dir)
    ).manifest().origin == _table_version(cases):
        inputs[CASE_REPORTS.name] = compacted.read()
    return inputs


def compact_stored_cases(spark: SparkSession, store_dir: str) -> None:
    """Materialize a large case table with its revisions applied, so that readers avoid the merge-on-read join."""
    cases = RevisedCases(spark, f"{store_dir}/current_cases")
    compacted = _compacted_cases_table(spark, store_dir)
    version = _table_version(cases.table)
    copies = (compacted, get_bucketed_case_table(spark, store_dir).stored)
    if (
        cases.table.exists()
        and all(copy.manifest().origin != version for copy in copies)
        and estimate_shuffle_partitions(cases.read())
    ):
        compacted.replace(cases.read(), origin=version)


def bucket_stored_cases(
    spark: SparkSession, store_dir: str, n_buckets: int | None = None
) -> None:
    """Write a copy of the current cases bucketed by location, so that time series jobs avoid a shuffle."""
    cases = _stored_tables(spark, store_dir).get(CASE_REPORTS.name)
    if cases is None:
        raise FileNotFoundError(f"{store_dir} holds no table of cases")
    version = _table_version(cases)
    reports = read_cases(spark, {CASE_REPORTS.name: _read_as_input(cases)})
    write_bucketed_cases(
        get_bucketed_case_table(spark, store_dir), reports, version, n_buckets
    )


def get_store_fingerprints(spark: SparkSession, store_dir: str) -> list[str]:
    """Return fingerprints that change on every write to the tables read by ``open_store``."""
    tables = {
        CASE_REPORTS.name: get_bucketed_case_table(spark, store_dir).stored
    } | _stored_tables(spark, store_dir)
    return [folder for table in tables.values() for folder in table.live_folders()]


def _table_version(table: TransactionalTable) -> str:
    return " ".join(table.live_folders())


def _compacted_cases_table(spark: SparkSession, store_dir: str) -> TransactionalTable:
    return TransactionalTable(spark, f"{store_dir}/settled_cases")


def _stored_tables(
    spark: SparkSession, store_dir: str
) -> dict[str, TransactionalTable]:
    tables = {}
    for dataset, names in _TABLES.items():
        for table in (
            TransactionalTable(spark, f"{store_dir}/{name}") for name in names
        ):
            if table.exists():
                tables.setdefault(dataset, table)
    return tables


def _read_as_input(table: TransactionalTable) -> DataFrame:
    match table.path.rpartition("/")[2]:
        case "current_cases":
            return RevisedCases(table.spark, table.path).read()
        case "measures":
            # Keep the raw string of an invalid end date, since null would be read as an open-ended interval.
            dates = {
                name: coalesce(col("raw")[name], col(name).cast("string"))
                for name in (START, END)
            }
            df = TableWithQuarantine(table.spark, table.path).all_rows()
            return df.withColumns(dates).withColumnRenamed(
                "measure", "response_measure"
            )
    return table.read().withColumnsRenamed(
        {category: category + CATEGORY_SUFFIX for category in CATEGORIES}
    )
