"""Read, deduplicate and parse the mobility report.

The report has no primary key. Identical raw rows are duplicates and count once. Different raw rows for the same
area and date are all kept, even if they parse to the same values, so deduplication must happen before parsing.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from curvewatch.functions.parsing import (
    PERCENT_PATTERN,
    blank_to_null,
    is_blank,
    parse_percent,
)
from curvewatch.functions.percent_codes import (
    decode_percent,
    decode_text,
    encode_percents,
)
from curvewatch.operators.partitioning import (
    distinct_encoded,
    estimate_shuffle_partitions,
)
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import CATEGORIES, CATEGORY_SUFFIX, MOBILITY_REPORTS

SUB_REGIONS = ("sub_region_1", "sub_region_2")
AREA_KEY = ("country_region", *SUB_REGIONS)
AREA_DAY_KEY = (*AREA_KEY, "date")
COUNTRY_DAY_KEY = ("country_region", "date")

# Categories reported alongside case counts: discretionary shopping, essential shopping and work.
EVERYDAY_CATEGORIES = ("retail_and_recreation", "grocery_and_pharmacy", "workplaces")


def read_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw mobility report, including duplicates."""
    return read_dataset(spark, data_dir, MOBILITY_REPORTS)


def raw_value(category: str) -> Column:
    """Return the raw string column for a category."""
    return col(category + CATEGORY_SUFFIX)


def has_valid_percent(category: str) -> Column:
    """Return whether a raw row has a valid integer percentage for the category."""
    return raw_value(category).rlike(PERCENT_PATTERN)


def is_national() -> Column:
    """Return whether a raw or typed row is at country level."""
    return is_blank(col("sub_region_1")) & is_blank(col("sub_region_2"))


def area_level() -> Column:
    """Return ``district``, ``region`` or ``national``, based on the most granular area name in the row."""
    return (
        when(is_national(), "national")
        .when(is_blank(col("sub_region_2")), "region")
        .otherwise("district")
    )


def area_columns() -> list[Column]:
    """Return the three area key columns, converting empty sub-regions to null."""
    return [
        col("country_region"),
        *[blank_to_null(col(name)).alias(name) for name in SUB_REGIONS],
    ]


def typed_values(categories: Sequence[str] = CATEGORIES) -> list[Column]:
    """Parse each category's raw value into an integer column. Invalid values become null."""
    return [
        parse_percent(raw_value(category)).alias(category) for category in categories
    ]


def typed_mobility(
    reports: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Select the area, date and one integer column per category (null if invalid). Duplicates are kept."""
    return reports.select(*area_columns(), "date", *typed_values(categories))


def area_reports(reports: DataFrame) -> DataFrame:
    """Select the area, date and raw values.

    The ``<sub-region>_was_empty`` flags distinguish empty strings from nulls, so only identical raw rows are equal.
    """
    empty_flags = [
        col(name).eqNullSafe("").alias(f"{name}_was_empty") for name in SUB_REGIONS
    ]
    return reports.select(
        *area_columns(), "date", *map(raw_value, CATEGORIES), *empty_flags
    )


def distinct_reports(reports: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Deduplicate ``area_reports`` and add ``typed_values``. Large inputs are partitioned on the ``by`` columns."""
    df = area_reports(reports)
    raw_columns = [category + CATEGORY_SUFFIX for category in CATEGORIES]
    n_partitions = estimate_shuffle_partitions(df)
    if not n_partitions:
        return df.distinct().select("*", *typed_values())
    encoded = distinct_encoded(
        df, by, n_partitions, partial(encode_percents, names=raw_columns)
    )
    raw_values = {name: decode_text(index) for index, name in enumerate(raw_columns)}
    parsed_values = {
        category: decode_percent(index) for index, category in enumerate(CATEGORIES)
    }
    return encoded.withColumns(raw_values | parsed_values).select(
        *df.columns, *CATEGORIES
    )


def mobility_rows(
    reports: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    by: Sequence[str] = AREA_KEY,
) -> DataFrame:
    """Return deduplicated, typed rows. Large inputs remain partitioned on the ``by`` columns."""
    return distinct_reports(reports, by).select(*AREA_DAY_KEY, *categories)


def national_rows(
    reports: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return deduplicated, typed country-level rows."""
    return mobility_rows(
        reports.filter(is_national()), categories, by=["country_region"]
    )


def valid_category_rows(reports: DataFrame, category: str) -> DataFrame:
    """Return the area, date and ``value`` of each distinct row with a valid percentage for the category."""
    return mobility_rows(
        reports.filter(has_valid_percent(category)), [category]
    ).withColumnRenamed(category, "value")


def valid_national_category_rows(reports: DataFrame, category: str) -> DataFrame:
    """Return the country-level subset of ``valid_category_rows``."""
    return national_rows(
        reports.filter(has_valid_percent(category)), [category]
    ).withColumnRenamed(category, "value")


def daily_totals(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Aggregate typed rows by country and date into ``n_rows`` and each category's sum and count (``n_<category>``)."""
    return df.groupBy(*COUNTRY_DAY_KEY).agg(
        count("*").alias("n_rows"),
        *[F.sum(category).alias(category) for category in categories],
        *[count(category).alias(f"n_{category}") for category in categories],
    )
