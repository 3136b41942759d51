"""Jobs that filter locations by their case or test counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from curvewatch.functions.dates import Day, day
from curvewatch.functions.parsing import parse_test_count
from curvewatch.operators.series import (
    first_threshold_crossings,
    entities_without_values,
)
from curvewatch.sources.cases import LOCATION_KEY, case_days, read_cases

# A location's "D-day" is the first day on which its total exceeds this many cases.
D_DAY_CASES = 20_000
MILESTONES = (10, 50, 10_000, D_DAY_CASES)


def _locations_where(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    return read_cases(spark, data_dir).filter(condition).select("location").distinct()


def locations_in_continent(
    spark: SparkSession, data_dir: str, continent: str = "Asia"
) -> DataFrame:
    """Return the locations with at least one report in ``continent``."""
    return _locations_where(spark, data_dir, col("continent") == continent)


def locations_above_on_date(
    spark: SparkSession,
    data_dir: str,
    continents: Sequence[str] = ("Asia", "Europe"),
    date: Day = "2020-04-01",
    above: int = 10,
) -> DataFrame:
    """Return the locations in ``continents`` whose total cases exceed ``above`` on the exact ``date``."""
    on_date = col("continent").isin(*continents) & (col("date") == day(date))
    return _locations_where(spark, data_dir, on_date & (col("total_cases") > above))


def locations_below_in_period(
    spark: SparkSession,
    data_dir: str,
    continent: str = "Africa",
    start: Day = "2020-04-01",
    end: Day = "2020-04-20",
    below: int = 10_000,
) -> DataFrame:
    """Return the locations in ``continent`` with a non-null total under ``below`` on any day of an inclusive period."""
    in_period = (col("continent") == continent) & col("date").between(
        day(start), day(end)
    )
    return _locations_where(spark, data_dir, in_period & (col("total_cases") < below))


def zero_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with exactly zero tests, to distinguish true zeros from missing data."""
    total_tests = col("total_tests")
    # Every string representation of zero starts with "0", and that predicate is pushed down to the file scan.
    zero_tests_df = read_cases(spark, data_dir).filter(
        total_tests.startswith("0") & (parse_test_count(total_tests) == 0)
    )
    return case_days(zero_tests_df, "total_tests")


def locations_without_tests(
    spark: SparkSession, data_dir: str, zero_is_missing: bool = True
) -> DataFrame:
    """Return the locations that never report tests, sorted by name. By default, zeros are treated as missing."""
    total_tests = parse_test_count(col("total_tests"))
    return entities_without_values(
        read_cases(spark, data_dir), LOCATION_KEY, total_tests, zero_is_missing
    ).orderBy("location")


def first_crossing_days(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return the first date on which each location's total exceeded each threshold, even if it later decreased."""
    return first_threshold_crossings(
        read_cases(spark, data_dir), LOCATION_KEY, "total_cases", thresholds
    )


def d_days(spark: SparkSession, data_dir: str, above: int = D_DAY_CASES) -> DataFrame:
    """Return each location's D-day (``first_date``) and its total cases on that day."""
    return first_crossing_days(spark, data_dir, [above]).drop("threshold")
