"""Completeness and consistency checks for each location's case series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from curvewatch.functions.arrays import evaluate_once, sorted_median
from curvewatch.operators.day_sets import (
    collapse_days,
    compute_date_coverage,
    date_bounds,
    fill_calendar,
)
from curvewatch.operators.intervals import END, START
from curvewatch.operators.series import (
    day_range_window,
    date_ordered_window,
    cumulative_window,
)
from curvewatch.plans.cases.waves import OUTBREAK_CASES
from curvewatch.sources.cases import (
    LOCATION_KEY,
    case_series,
    known_case_counts,
    read_cases,
)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's first and last date, the span in days and the number of days reported."""
    return compute_date_coverage(read_cases(spark, data_dir), LOCATION_KEY)


def date_gaps(
    spark: SparkSession, data_dir: str, min_total: int = OUTBREAK_CASES
) -> DataFrame:
    """Find locations with date gaps among their reports with at least ``min_total`` total cases.

    Zero-case runs count reports rather than days, so run lengths may be inaccurate for these locations.
    """
    coverage = compute_date_coverage(
        read_cases(spark, data_dir).filter(col("total_cases") >= min_total),
        LOCATION_KEY,
    )
    return coverage.filter(col("span_days") != col("observed_days")).select(
        "location", "span_days", "observed_days"
    )


def missing_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps after each location's first report; ``ongoing`` gaps extend to the table's latest date."""
    reports = read_cases(spark, data_dir)
    _, max_date = date_bounds(reports)
    next_start = lead(START).over(date_ordered_window(LOCATION_KEY, START))
    periods = collapse_days(reports, LOCATION_KEY).withColumn("resumed", next_start)
    gap_end = coalesce(date_sub("resumed", 1), max_date)
    gaps = periods.select(
        "location",
        date_add(END, 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, END).alias("n_days"),
        col("resumed").isNull().alias("ongoing"),
    )
    return gaps.filter(col("n_days") > 0)


def case_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per location and day in the table's date range, flagging gaps and forward-filling totals."""
    reports = read_cases(spark, data_dir)
    filled_total = last("total_cases", ignorenulls=True).over(
        cumulative_window(LOCATION_KEY)
    )
    series = case_series(reports, "new_cases", "total_cases").withColumn(
        "total_cases", filled_total
    )
    is_reported = col("date") == col("source_date")
    return fill_calendar(series, LOCATION_KEY, *date_bounds(reports)).select(
        "location",
        "date",
        is_reported.alias("reported"),
        when(is_reported, col("new_cases")).alias("new_cases"),
        when(col("date") >= col("source_date"), col("total_cases")).alias("last_total"),
    )


def cumulative_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports where the day-over-day change in ``total_cases`` is negative or differs from ``new_cases``."""
    reports_with_total = read_cases(spark, data_dir).filter(
        col("total_cases").isNotNull()
    )
    date_window = date_ordered_window(LOCATION_KEY)
    is_consecutive = datediff("date", lag("date").over(date_window)) == 1
    total_change = when(
        is_consecutive, col("total_cases") - lag("total_cases").over(date_window)
    )
    changes = case_series(reports_with_total, "new_cases", "total_cases").withColumn(
        "total_change", total_change
    )
    is_decrease = col("total_change") < 0
    is_mismatch = coalesce(col("new_cases") != col("total_change"), lit(False))
    return (
        changes.filter(is_decrease | is_mismatch)
        .drop("total_cases")
        .withColumns({"fell": is_decrease, "mismatch": is_mismatch})
    )


def continent_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continent labels, including null, that are less frequent than a location's mode (``usual_continent``).

    Continent aggregates use each row's own label, so these days are misattributed or dropped.
    If labels tie for most frequent, the first alphabetically is the mode, and none of the tied labels is reported.
    """
    series = case_series(read_cases(spark, data_dir), "continent")
    label_counts = series.groupBy("location", "continent").agg(
        count("*").alias("n_days")
    )
    frequency_window = Window.partitionBy("location").orderBy(
        desc("n_days"), asc_nulls_last("continent")
    )
    with_mode = label_counts.withColumns(
        {
            f"usual_{name}": first(name).over(frequency_window)
            for name in ("continent", "n_days")
        }
    )
    return with_mode.filter(col("n_days") < col("usual_n_days")).drop("usual_n_days")


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for detecting spikes against a rolling median.

    A spike exceeds both ``above`` and ``factor`` times the median of the other counts within ``days`` days
    on either side. At least ``min_neighbours`` such counts are required.
    """

    days: int = 7
    min_neighbours: int = 7
    above: int = 50
    factor: float = 5

    def judge(self, series: DataFrame) -> DataFrame:
        """Add ``is_spike`` to a series of non-null counts.

        The median (``usual``) and ``n_neighbours`` are computed only for spike candidates.
        """
        cases = col("new_cases")
        window_values = col("around")
        with_values = series.withColumn(
            "around",
            collect_list(cases).over(
                day_range_window(LOCATION_KEY, -self.days, self.days)
            ),
        )
        is_candidate = (cases > self.above) & (
            size(window_values) > self.min_neighbours
        )
        with_sorted_values = with_values.withColumn(
            "around", evaluate_once(when(is_candidate, sort_array(window_values)))
        )
        current_pos = array_position(window_values, cases).cast("int")
        neighbours = concat(
            F.slice(window_values, 1, current_pos - 1),
            F.slice(window_values, current_pos + 1, size(window_values)),
        )
        with_median = with_sorted_values.withColumn(
            "around", evaluate_once(neighbours)
        ).select(
            *series.columns,
            sorted_median(window_values).alias("usual"),
            size(window_values).alias("n_neighbours"),
        )
        return with_median.withColumn(
            "is_spike", (cases > self.factor * col("usual")).eqNullSafe(True)
        )


def case_spikes(
    spark: SparkSession,
    data_dir: str,
    days: int = SpikeRule.days,
    min_neighbours: int = SpikeRule.min_neighbours,
    threshold: int = SpikeRule.above,
    factor: float = SpikeRule.factor,
) -> DataFrame:
    """Find daily counts above both ``threshold`` and ``factor`` times the median of the ``days`` days on either side.

    A spike usually indicates a reporting backlog. Using the median prevents one spike from masking another.
    """
    series = case_series(known_case_counts(read_cases(spark, data_dir)), "new_cases")
    return (
        SpikeRule(days, min_neighbours, threshold, factor)
        .judge(series)
        .filter("is_spike")
        .drop("is_spike")
    )
