"""Aggregates, rates and rankings of new cases over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    exp,
    lag,
    lit,
    log,
    month,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
    year,
)

from curvewatch.functions.dates import Day, day, month_start
from curvewatch.operators.ranking import top_k
from curvewatch.operators.reshape import union_by_name
from curvewatch.operators.series import (
    day_range_window,
    date_ordered_window,
    cumulative_window,
    trend,
)
from curvewatch.sources.cases import (
    LOCATION_KEY,
    case_days,
    case_series,
    continent_case_days,
    has_continent,
    known_case_counts,
    read_cases,
)
from curvewatch.sources.documents import current_documents, read_document_lines
from curvewatch.sources.stored import store

COMPARED_CONTINENTS = ("Europe", "North America")


def monthly_cases_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum worldwide new cases per month in chronological order, excluding roll-up rows."""
    return trend(continent_case_days(read_cases(spark, data_dir)), "new_cases", "month")


def monthly_cases_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases, grouped and ordered by continent and month; null if all of a month's counts are missing."""
    return trend(
        continent_case_days(read_cases(spark, data_dir)),
        "new_cases",
        "month",
        by=["continent"],
    )


def monthly_cases_from_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the JSON export's new cases per continent and month, and write them as documents with a nested ``_id``."""
    documents = current_documents(
        read_document_lines(spark, data_dir), "continent", "new_cases"
    ).filter(has_continent())
    group_key = struct(
        "continent", year("date").alias("year"), month("date").alias("month")
    )
    monthly_totals = (
        documents.groupBy(group_key.alias("_id"))
        .agg(F.sum("new_cases").alias("new_cases"))
        .orderBy("_id")
    )
    return (
        store(monthly_totals, output_dir, "monthly_case_documents", "json")
        .orderBy("_id")
        .select("_id.*", "new_cases")
    )


def daily_continent_trend(reports: DataFrame, continents: Sequence[str]) -> DataFrame:
    """Sum daily new cases from raw reports for the given continents, ordered by continent and date."""
    daily_cases = continent_case_days(
        reports.filter(col("continent").isin(*continents))
    )
    return trend(daily_cases, "new_cases", "day", by=["continent"]).select(
        "date", "continent", "new_cases"
    )


def daily_cases_in_range(
    spark: SparkSession,
    data_dir: str,
    continents: Sequence[str] = COMPARED_CONTINENTS,
    start: Day = "2020-07-27",
    end: Day = "2020-08-01",
) -> DataFrame:
    """Return daily new cases for the given continents from ``start`` to ``end`` inclusive."""
    reports_in_range = read_cases(spark, data_dir).filter(
        col("date").between(day(start), day(end))
    )
    return daily_continent_trend(reports_in_range, continents)


def top_case_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` daily counts across locations, breaking ties by earliest date, then location name.

    Rows below the k-th highest distinct count cannot be in the top k, so they are filtered out before
    deduplication. This avoids shuffling the full table.
    """
    reports = known_case_counts(read_cases(spark, data_dir).filter(has_continent()))
    top_counts = (
        reports.select("new_cases").distinct().orderBy(desc("new_cases")).limit(k)
    )
    candidates = reports.filter(
        col("new_cases") >= top_counts.agg(F.min("new_cases")).scalar()
    )
    return top_k(
        case_days(candidates, "new_cases"), [desc("new_cases"), "date", "location"], k
    )


def rolling_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing seven-day sum, the previous week's sum, and their ratio if all 14 days have counts."""
    week_window = day_range_window(LOCATION_KEY, -6, 0)
    previous_week_window = day_range_window(LOCATION_KEY, -13, -7)
    rolling_totals = case_series(read_cases(spark, data_dir), "new_cases").select(
        "location",
        "date",
        F.sum("new_cases").over(week_window).alias("week_cases"),
        count("new_cases").over(week_window).cast("int").alias("n_known"),
        F.sum("new_cases").over(previous_week_window).alias("previous_week_cases"),
        count("new_cases").over(previous_week_window).alias("previous_known"),
    )
    is_comparable = (
        (col("n_known") == 7)
        & (col("previous_known") == 7)
        & (col("previous_week_cases") > 0)
    )
    growth = when(is_comparable, col("week_cases") / col("previous_week_cases"))
    return rolling_totals.withColumn("growth", growth).drop("previous_known")


def positivity_between_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per new test between each location's consecutive test reports, regardless of date gaps."""
    running_totals = case_series(
        read_cases(spark, data_dir), "new_cases", "total_tests"
    ).withColumns(
        {
            "cases_so_far": F.sum(coalesce("new_cases", lit(0))).over(
                cumulative_window(LOCATION_KEY)
            ),
            "known_so_far": count("new_cases").over(cumulative_window(LOCATION_KEY)),
        }
    )
    date_window = date_ordered_window(LOCATION_KEY)
    new_tests, new_cases, n_non_null = (
        col(name) - lag(name).over(date_window)
        for name in ("total_tests", "cases_so_far", "known_so_far")
    )
    deltas = running_totals.filter(col("total_tests").isNotNull()).select(
        "location",
        "date",
        lag("date").over(date_window).alias("previous_date"),
        new_tests.alias("new_tests"),
        when(n_non_null > 0, new_cases).alias("new_cases"),
    )
    positivity = when(col("new_tests") > 0, col("new_cases") / col("new_tests"))
    return deltas.filter(col("previous_date").isNotNull()).withColumn(
        "positivity", positivity
    )


def case_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly new cases by location, continent and world, with each row's share of its parent total.

    The continent totals, one per continent and month, are broadcast for the join to locations. A window or a
    shuffle join would put a whole continent in one task.
    """
    series = case_series(
        read_cases(spark, data_dir).filter(has_continent()), "continent", "new_cases"
    )
    case_sum = F.sum("new_cases").alias("new_cases")
    location_totals = series.groupBy(
        "continent", "location", month_start(col("date")).alias("month_start")
    ).agg(case_sum)
    continent_totals = location_totals.groupBy("continent", "month_start").agg(case_sum)
    parent_totals = broadcast(continent_totals.withColumnRenamed("new_cases", "above"))
    world_sum = F.sum("new_cases").over(Window.partitionBy("month_start"))
    rollup = union_by_name(
        location_totals.join(parent_totals, ["continent", "month_start"]).withColumn(
            "level", lit("location")
        ),
        continent_totals.withColumns({"above": world_sum, "level": lit("continent")}),
        continent_totals.groupBy("month_start")
        .agg(case_sum)
        .withColumn("level", lit("world")),
    )
    share = try_divide("new_cases", "above").alias("share")
    return rollup.select(
        "level", "continent", "location", "month_start", "new_cases", share
    )


def case_growth_rates(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Fit ``start_level * daily_factor ** day`` to each location's positive daily counts in each month.

    Uses log-linear least squares and keeps months with at least ``min_days`` positive counts.
    """
    series = case_series(
        known_case_counts(read_cases(spark, data_dir)).filter(col("new_cases") > 0),
        "new_cases",
    )
    log_cases = log("new_cases")
    elapsed_days = dayofmonth("date") - 1
    fits = series.groupBy(
        "location", month_start(col("date")).alias("month_start")
    ).agg(
        count("*").alias("n_days"),
        exp(regr_intercept(log_cases, elapsed_days)).alias("start_level"),
        exp(regr_slope(log_cases, elapsed_days)).alias("daily_factor"),
    )
    return fits.filter(col("n_days") >= min_days)
