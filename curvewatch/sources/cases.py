"""Typed views of the raw case reports.

Rows with the same location and date are duplicates, so any projection that includes both columns
can be deduplicated independently. Filter the raw rows first so that predicates are pushed down to the file scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan

from curvewatch.functions.parsing import blank_to_null, parse_test_count, whole_count
from curvewatch.operators.day_sets import deduplicate_daily_values
from curvewatch.operators.partitioning import distinct_by
from curvewatch.operators.series import distinct_by_entity
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import CASE_REPORTS

LOCATION_KEY = ("location",)
CASE_KEY = ("location", "date")
CASE_COLUMNS = tuple(CASE_REPORTS.schema.names)

_CLEANERS = {
    "continent": blank_to_null,
    "new_cases": whole_count,
    "total_tests": parse_test_count,
}


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw case reports, including duplicates."""
    return read_dataset(spark, data_dir, CASE_REPORTS)


def has_continent() -> Column:
    """Return a predicate for rows with a continent. Multi-location roll-ups have none and would be double-counted."""
    return col("continent") != ""


def clean_columns(*names: str) -> list[Column]:
    """Return the named columns of a raw case report or revision, typed and with missing values normalized to null."""
    return [
        _CLEANERS[name](col(name)).alias(name) if name in _CLEANERS else col(name)
        for name in names
    ]


def case_days(cases_df: DataFrame, *columns: str) -> DataFrame:
    """Return one typed row per location and date, for lookups and joins on that key."""
    return distinct_by(
        cases_df.select(clean_columns(*CASE_KEY, *columns)), LOCATION_KEY
    )


def continent_case_days(cases_df: DataFrame) -> DataFrame:
    """Return continent and new cases once per location and date, excluding roll-ups, for summing across locations."""
    typed_df = cases_df.filter(has_continent()).select(
        "continent", *clean_columns(*CASE_KEY, "new_cases")
    )
    return deduplicate_daily_values(typed_df, ["location", "continent"], "new_cases")


def case_series(cases_df: DataFrame, *columns: str) -> DataFrame:
    """Return one typed row per location and date, partitioned by location for window functions."""
    return distinct_by_entity(
        cases_df.select(clean_columns(*CASE_KEY, *columns)), LOCATION_KEY
    )


def known_case_counts(cases_df: DataFrame) -> DataFrame:
    """Return the raw reports where ``new_cases`` is neither null nor NaN."""
    return cases_df.filter(col("new_cases").isNotNull() & ~isnan("new_cases"))


def country_continents(cases_df: DataFrame) -> DataFrame:
    """Return the distinct ``country`` and ``continent`` pairs in the case reports."""
    return (
        cases_df.filter(has_continent())
        .select(col("location").alias("country"), "continent")
        .distinct()
    )


def filter_by_continent(
    df: DataFrame, cases_df: DataFrame, continent: str, few_per_country: bool = False
) -> DataFrame:
    """Keep the rows whose ``country`` has a case report in ``continent``, using a semi join to avoid fan-out.

    Spark's skew join optimization only applies when the join itself shuffles both sides. Set ``few_per_country``
    when ``df`` has few rows per country, to skip skew handling and save a shuffle.
    """
    continent_df = cases_df.filter(has_continent() & (col("continent") == continent))
    countries_df = (
        continent_df.select("location").distinct().toDF("country")
        if few_per_country
        else country_continents(continent_df)
    )
    return df.join(countries_df, "country", "left_semi")
