"""Small work tables that let other tools look up names and totals without scanning the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from curvewatch.plans.cases.lookups import latest_totals
from curvewatch.sources.cases import country_continents, read_cases
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import CASE_REPORTS, MOBILITY_REPORTS, RESPONSE_MEASURES
from curvewatch.sources.work_tables import WorkTable

_NAME_COLUMNS = (
    (CASE_REPORTS, "location"),
    (RESPONSE_MEASURES, "country"),
    (MOBILITY_REPORTS, "country_region"),
)


def store_continent_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every country and continent pair found in the case reports."""
    with WorkTable(
        spark, output_dir, "continent_directory", "country string, continent string"
    ) as table:
        table.insert(country_continents(read_cases(spark, data_dir)))
    return table.read()


def store_latest_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each country's latest known case total and its as-of date."""
    with WorkTable(
        spark, output_dir, "latest_totals", "country string, as_of date, cases bigint"
    ) as table:
        table.insert(latest_totals(read_cases(spark, data_dir)))
    return table.read()


def store_name_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every country name variant with its row count, appending one dataset at a time."""
    with WorkTable(
        spark, output_dir, "name_directory", "source string, name string, n_rows bigint"
    ) as table:
        for dataset, column in _NAME_COLUMNS:
            grouped = read_dataset(spark, data_dir, dataset).groupBy(
                col(column).alias("name")
            )
            table.append(
                grouped.agg(
                    count("*").alias("n_rows"), lit(dataset.name).alias("source")
                )
            )
    return table.read()
