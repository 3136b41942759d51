"""Common lookups and summaries for the mobility report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curvewatch.functions.parsing import convert_or_default, is_blank, parse_percent
from curvewatch.operators.day_sets import compute_date_coverage, date_bounds
from curvewatch.operators.series import entities_without_values
from curvewatch.plans.mobility.rankings import top_mobility_change
from curvewatch.sources.cases import case_series, read_cases
from curvewatch.sources.mobility import (
    area_columns,
    is_national,
    raw_value,
    read_mobility,
)
from curvewatch.sources.schemas import CATEGORIES


def mobility_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries, regions and districts in the report."""
    return read_mobility(spark, data_dir).select(area_columns()).distinct()


def districts_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return districts with a blank region, which a region-only check would misclassify as national rows."""
    is_orphaned = is_blank(col("sub_region_1")) & ~is_blank(col("sub_region_2"))
    return (
        read_mobility(spark, data_dir)
        .filter(is_orphaned)
        .select("country_region", "sub_region_2")
        .distinct()
    )


def national_mobility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and observed days of each country's national series."""
    return compute_date_coverage(
        read_mobility(spark, data_dir).filter(is_national()), ["country_region"]
    )


def countries_without_category(
    spark: SparkSession, data_dir: str, category: str = "parks"
) -> DataFrame:
    """Return countries with no valid national value for ``category``. Zero counts as a valid value."""
    national = read_mobility(spark, data_dir).filter(is_national())
    return entities_without_values(
        national,
        ["country_region"],
        parse_percent(raw_value(category)),
        zero_is_missing=False,
    )


def zero_filled_national_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated national rows, replacing unparseable values with 0 (no change) and preserving nulls."""
    values = [
        convert_or_default(raw_value(category), parse_percent, 0).alias(category)
        for category in CATEGORIES
    ]
    return (
        read_mobility(spark, data_dir)
        .filter(is_national())
        .distinct()
        .select("country_region", "date", *values)
    )


def top_readable_mobility_change(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Run ``top_mobility_change`` with missing values excluded, so that gaps do not lower a score."""
    return top_mobility_change(spark, data_dir, k, missing_as_zero=False)


def cases_in_mobility_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases per location over the mobility report's date range, so the two datasets are comparable."""
    cases_in_range = read_cases(spark, data_dir).filter(
        col("date").between(*date_bounds(read_mobility(spark, data_dir)))
    )
    return (
        case_series(cases_in_range, "new_cases")
        .groupBy("location")
        .agg(F.sum("new_cases").alias("new_cases"))
    )
