"""Active periods, adoption counts, overlaps and durations of measures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    lead,
    least,
    lit,
    product,
    when,
)

from curvewatch.functions.dates import Day, day
from curvewatch.operators.day_sets import collapse_days
from curvewatch.operators.intervals import (
    END,
    START,
    rename_to_period_columns,
    to_boundary_events,
    expand_intervals,
    interval_length_days,
    merge_intervals,
    sum_boundary_events,
    overlapping_pairs,
    peak_periods,
)
from curvewatch.operators.reshape import union_by_name
from curvewatch.operators.series import date_ordered_window, cumulative_window
from curvewatch.operators.skew import find_hot_keys
from curvewatch.sources.cases import country_continents, read_cases
from curvewatch.sources.measures import (
    COUNTRY_MEASURE_KEY,
    DEFAULT_END_DATE,
    is_valid_interval,
    explode_notice_days,
    measure_intervals,
    read_measures,
    read_notices,
    typed_measure_columns,
)
from curvewatch.sources.workspace import checkpoint


def merged_measure_periods(
    spark: SparkSession, data_dir: str, open_end: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Merge overlapping or adjacent intervals into continuous periods per country and measure."""
    return rename_to_period_columns(
        merge_intervals(
            measure_intervals(read_measures(spark, data_dir), open_end),
            COUNTRY_MEASURE_KEY,
        )
    )


def notice_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the dates listed in notices into continuous periods per country and measure."""
    periods = collapse_days(
        explode_notice_days(read_notices(spark, data_dir)), COUNTRY_MEASURE_KEY
    )
    return rename_to_period_columns(
        periods.withColumn("n_days", interval_length_days())
    )


def active_measures_daily(
    spark: SparkSession, data_dir: str, open_end: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Count active intervals, active countries and countries starting a period, per measure and day.

    Running totals are computed over boundary dates, and only the result is expanded to daily rows.
    """
    measure_key = ["measure"]
    intervals = measure_intervals(read_measures(spark, data_dir), open_end)
    events = union_by_name(
        to_boundary_events(intervals, measure_key, "intervals"),
        to_boundary_events(
            merge_intervals(intervals, COUNTRY_MEASURE_KEY), measure_key, "countries"
        ),
    )
    deltas = events.groupBy("measure", "date").agg(
        F.sum("intervals").alias("intervals"),
        F.sum("countries").alias("countries"),
        count_if(col("countries") > 0).alias("started"),
    )
    segments = deltas.select(
        "measure",
        "started",
        col("date").alias(START),
        date_sub(lead("date").over(date_ordered_window(measure_key)), 1).alias(END),
        F.sum("intervals").over(cumulative_window(measure_key)).alias("n_intervals"),
        F.sum("countries").over(cumulative_window(measure_key)).alias("n_countries"),
    )
    n_started = when(col("date") == col(START), col("started")).otherwise(0)
    days = expand_intervals(segments.filter(col("n_intervals") > 0))
    return days.select(
        "measure", "date", "n_intervals", "n_countries", n_started.alias("n_started")
    )


def peak_periods_all_measures(
    spark: SparkSession, data_dir: str, open_end: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Return the periods with the most active intervals per continent and measure."""
    intervals = measure_intervals(read_measures(spark, data_dir), open_end)
    deltas = sum_boundary_events(
        to_boundary_events(intervals, COUNTRY_MEASURE_KEY), COUNTRY_MEASURE_KEY
    )
    with_continent = deltas.join(
        country_continents(read_cases(spark, data_dir)), "country"
    )
    return rename_to_period_columns(
        peak_periods(with_continent, ["continent", "measure"])
    )


def measure_overlap_days(
    spark: SparkSession,
    data_dir: str,
    open_end: Day = DEFAULT_END_DATE,
    intervals_per_task: int = 2_000,
) -> DataFrame:
    """For each pair of measures, count the country-days and countries in which both were active.

    A country with more than ``intervals_per_task`` periods is treated as a hot key and split across tasks.
    """
    intervals = measure_intervals(read_measures(spark, data_dir), open_end)
    periods = checkpoint(
        merge_intervals(intervals, COUNTRY_MEASURE_KEY).drop("n_intervals")
    )
    hot_keys = find_hot_keys(periods, ["country"], intervals_per_task)
    overlaps = overlapping_pairs(periods, ["country"], "measure", hot=hot_keys)
    return overlaps.groupBy("measure_a", "measure_b").agg(
        F.sum("shared_days").alias("country_days"),
        count_distinct("country").alias("n_countries"),
    )


def measure_duration_curves(
    spark: SparkSession, data_dir: str, cut_off: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Compute each measure's Kaplan-Meier survival curve: the share of intervals still active after each duration.

    Intervals that are open-ended or end after ``cut_off`` are right-censored at that date and counted as
    running. Treating them as lifted would underestimate measure durations.
    """
    typed_measures = read_measures(spark, data_dir).select(typed_measure_columns())
    intervals = typed_measures.filter(
        is_valid_interval() & (col(START) <= day(cut_off))
    ).distinct()
    is_lifted = coalesce(col(END) <= day(cut_off), lit(False))
    duration = datediff(least(END, day(cut_off)), START) + 1
    # One row per measure and duration, so each window partition is bounded by the date range.
    duration_counts = intervals.groupBy("measure", duration.alias("duration_days")).agg(
        count_if(is_lifted).alias("n_lifted"), count_if(~is_lifted).alias("n_running")
    )
    window = Window.partitionBy("measure")
    at_risk = F.sum(col("n_lifted") + col("n_running")).over(
        window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("n_lifted") / col("n_at_risk")).over(
        window.orderBy("duration_days")
    )
    risk_table = duration_counts.select(
        "measure", "duration_days", at_risk.alias("n_at_risk"), "n_lifted", "n_running"
    )
    return risk_table.withColumn("share_in_force", survival)
