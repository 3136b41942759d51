"""Audits that compare raw datasets with their schemas and with each other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, struct
from pyspark.sql.types import DoubleType, StringType, StructField

from curvewatch.functions.text import fold_name
from curvewatch.operators.reshape import aggregate_and_unpivot, union_by_name
from curvewatch.sources.cases import CASE_KEY, clean_columns, read_cases
from curvewatch.sources.documents import current_documents, read_document_lines
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import (
    CASE_REPORTS,
    MOBILITY_REPORTS,
    RESPONSE_MEASURES,
    Dataset,
)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty string, ``NA`` and NaN values in each raw column, in one scan per table."""

    def profile_dataset(dataset: Dataset) -> DataFrame:
        counts = {field.name: _missing_counts(field) for field in dataset.schema}
        column_stats = aggregate_and_unpivot(
            read_dataset(spark, data_dir, dataset), [], "column_name", counts
        )
        return column_stats.select(lit(dataset.name).alias("table_name"), "*")

    return union_by_name(
        profile_dataset(CASE_REPORTS),
        profile_dataset(RESPONSE_MEASURES),
        profile_dataset(MOBILITY_REPORTS),
    )


def _missing_counts(field: StructField) -> dict[str, Column]:
    value = col(field.name)
    conditions = {
        "n_null": value.isNull(),
        "n_empty": None,
        "n_na": None,
        "n_nan": None,
    }
    if isinstance(field.dataType, StringType):
        conditions |= {
            "n_empty": value == "",
            "n_na": value == "NA",
            "n_nan": value == "NaN",
        }
    elif isinstance(field.dataType, DoubleType):
        conditions |= {"n_nan": isnan(value)}
    zero = lit(0).cast("bigint")
    return {"n_rows": count("*")} | {
        name: zero if cond is None else count_if(cond)
        for name, cond in conditions.items()
    }


def country_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names in the measure and mobility data that match no case location, and suggest a match.

    Joins compare names exactly, so these rows are silently dropped. The ``suggestion`` is the first
    location that differs only in leading or trailing spaces, Unicode form or case.
    """

    def read_names(dataset: Dataset, column: str) -> DataFrame:
        df = read_dataset(spark, data_dir, dataset)
        return df.select(lit(dataset.name).alias("source"), col(column).alias("name"))

    country_names = union_by_name(
        read_names(RESPONSE_MEASURES, "country"),
        read_names(MOBILITY_REPORTS, "country_region"),
    )
    locations = read_names(CASE_REPORTS, "location").select("name").distinct()
    unmatched = (
        country_names.groupBy("source", "name")
        .agg(count("*").alias("n_rows"))
        .join(locations, "name", "left_anti")
    )
    normalized_name = fold_name(col("name"))
    suggestions = (
        locations.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(F.min("name").alias("suggestion"))
    )
    with_suggestions = unmatched.withColumn("folded", normalized_name).join(
        suggestions, "folded", "left"
    )
    return with_suggestions.select("source", "name", "n_rows", "suggestion")


def reconcile_case_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's days that match, differ or exist on only one side between the case table and JSON export.

    A day matches if both ``new_cases`` and ``total_cases`` are equal under null-safe comparison.
    """
    metric_cols = ("new_cases", "total_cases")
    reports = read_cases(spark, data_dir).select(clean_columns(*CASE_KEY, *metric_cols))
    # Duplicates are interchangeable, and grouping on the key alone leaves the rows partitioned for the join.
    deduplicated = reports.groupBy(*CASE_KEY).agg(
        struct(*[F.max(name).alias(name) for name in metric_cols]).alias("table")
    )
    documents = current_documents(read_document_lines(spark, data_dir), *metric_cols)
    joined = deduplicated.join(
        documents.select(*CASE_KEY, struct(*metric_cols).alias("document")),
        list(CASE_KEY),
        "full",
    )
    table_metrics = col("table")
    document_metrics = col("document")
    return joined.groupBy("location").agg(
        count_if(table_metrics == document_metrics).alias("days_equal"),
        count_if(table_metrics != document_metrics).alias("days_differing"),
        count_if(document_metrics.isNull()).alias("days_table_only"),
        count_if(table_metrics.isNull()).alias("days_documents_only"),
    )
