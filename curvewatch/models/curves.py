"""Monotonic repair, segmentation and similarity search for each location's case curve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from curvewatch.functions.arrays import evaluate_once
from curvewatch.functions.dates import week_number
from curvewatch.functions.sequences import find_optimal_segments, isotonic_fit
from curvewatch.operators.neighbours import NeighbourSearch
from curvewatch.operators.series import collect_series
from curvewatch.sources.cases import (
    CASE_KEY,
    LOCATION_KEY,
    case_series,
    clean_columns,
    known_case_counts,
    read_cases,
)


def repair_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published total with a non-decreasing ``repaired_total`` fitted by isotonic regression."""
    with_total = read_cases(spark, data_dir).filter(col("total_cases").isNotNull())
    curves = collect_series(with_total.select(*CASE_KEY, "total_cases"), LOCATION_KEY)
    fitted = curves.select(
        "location",
        "series.date",
        "series.total_cases",
        isotonic_fit(col("series.total_cases")).alias("repaired_total"),
    )
    return fitted.select(
        "location", inline(arrays_zip("date", "total_cases", "repaired_total"))
    )


def case_curve_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 4
) -> DataFrame:
    """Return the segment start dates of the best piecewise-constant fit to each location's known daily counts."""
    daily_counts = known_case_counts(read_cases(spark, data_dir)).select(
        clean_columns(*CASE_KEY, "new_cases")
    )
    fitted = collect_series(daily_counts, LOCATION_KEY).withColumn(
        "cut", find_optimal_segments(col("series.new_cases"), n_segments)
    )
    return fitted.select(
        "location",
        size("series").cast("bigint").alias("n_days"),
        transform("cut.starts", lambda start: col("series")[start]["date"]).alias(
            "segment_starts"
        ),
        "cut.squared_error",
    )


def build_weekly_curves(reports: DataFrame) -> DataFrame:
    """Build an L2-normalised ``vector`` of weekly cases for each location (``id``), excluding all-zero curves.

    Negative weekly totals are treated as 0. Vectors have one dimension per week in which any location reported a case.
    """
    known_counts = known_case_counts(reports)
    week = week_number(col("date"))
    weeks_with_cases = (
        known_counts.filter(col("new_cases") > 0)
        .agg(sort_array(collect_set(week)))
        .scalar()
    )
    daily_cases = case_series(known_counts, "new_cases")
    weekly_cases = daily_cases.groupBy("location", week.alias("week")).agg(
        F.sum("new_cases").alias("cases")
    )
    curves = (
        weekly_cases.filter(col("cases") > 0)
        .groupBy("location")
        .agg(
            map_from_entries(collect_list(struct("week", "cases"))).alias("by_week"),
            sqrt(F.sum(F.pow("cases", 2))).alias("length"),
        )
        .withColumn("calendar", evaluate_once(weeks_with_cases))
    )
    norm = col("length")
    vector = transform(
        "calendar",
        lambda week_num: coalesce(try_element_at("by_week", week_num), lit(0)) / norm,
    )
    return curves.select(col("location").alias("id"), vector.alias("vector"))


def similar_case_curves(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each location's ``k`` approximate nearest neighbours by cosine similarity of their weekly curves.

    The search is approximate, but every returned ``similarity`` is exact.
    """
    neighbours = NeighbourSearch(k).run(
        build_weekly_curves(read_cases(spark, data_dir))
    )
    return neighbours.withColumnRenamed("id", "location")
