"""Analyze cases and mobility in relation to active measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from curvewatch.functions.dates import Day
from curvewatch.functions.parsing import parse_day
from curvewatch.operators.intervals import (
    END,
    INTERVALS_PER_TASK,
    START,
    to_boundary_events,
    join_days_to_periods,
    merge_intervals,
    add_range_sums,
)
from curvewatch.operators.partitioning import colocate_by_keys, repartition_for_join
from curvewatch.operators.reshape import union_by_name, stack
from curvewatch.operators.series import (
    day_range_window,
    first_threshold_crossings,
    cumulative_window,
)
from curvewatch.operators.skew import find_hot_keys
from curvewatch.plans.cases.locations import D_DAY_CASES
from curvewatch.plans.cases.waves import WAVE_COLUMNS, WaveRule
from curvewatch.sources.cases import (
    CASE_KEY,
    LOCATION_KEY,
    case_days,
    case_series,
    clean_columns,
    read_cases,
)
from curvewatch.sources.measures import (
    COUNTRY_MEASURE_KEY,
    DEFAULT_END_DATE,
    measure_intervals,
    measure_starts,
    read_measures,
)
from curvewatch.sources.mobility import (
    COUNTRY_DAY_KEY,
    daily_totals,
    mobility_rows,
    national_rows,
    read_mobility,
)
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import store
from curvewatch.sources.workspace import checkpoint


def cases_during_measures(
    spark: SparkSession, data_dir: str, open_end: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Return the country's reported day count and total new cases for each distinct measure interval."""
    intervals = measure_intervals(read_measures(spark, data_dir), open_end).distinct()
    daily_cases = read_cases(spark, data_dir).select(
        col("location").alias("country"), *clean_columns("date", "new_cases")
    )
    metrics = {
        "n_days": lit(1),
        "n_known": isnotnull("new_cases").cast("int"),
        "new_cases": col("new_cases"),
    }
    totals = add_range_sums(intervals, daily_cases, ["country"], metrics)
    return totals.withColumn(
        "new_cases", when(col("n_known") > 0, col("new_cases"))
    ).drop("n_known")


def mobility_during_measures(
    spark: SparkSession, data_dir: str, open_end: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Average workplace and residential mobility across the country's areas for each distinct measure interval."""
    categories = ("workplaces", "residential")
    intervals = measure_intervals(read_measures(spark, data_dir), open_end).distinct()
    mobility = mobility_rows(read_mobility(spark, data_dir), categories)
    daily_mobility = daily_totals(
        repartition_for_join(mobility, COUNTRY_DAY_KEY), categories
    )
    metrics = {
        name: col(name)
        for name in daily_mobility.columns
        if name not in COUNTRY_DAY_KEY
    }
    totals = add_range_sums(
        intervals,
        daily_mobility.withColumnRenamed("country_region", "country"),
        ["country"],
        metrics,
    )
    means = [
        try_divide(category, f"n_{category}").alias(category) for category in categories
    ]
    return totals.select(*intervals.columns, "n_rows", *means)


def cases_before_after_measures(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """For each measure, sum the cases in the ``days`` before and after its start dates and count the decreases.

    A start date is included only if its country reported a count on every day of both windows.
    """
    before_window = day_range_window(LOCATION_KEY, -days, -1)
    after_window = day_range_window(LOCATION_KEY, 0, days - 1)
    window_totals = case_series(read_cases(spark, data_dir), "new_cases").select(
        col("location").alias("country"),
        "date",
        F.sum("new_cases").over(before_window).alias("before"),
        F.sum("new_cases").over(after_window).alias("after"),
        (
            count("new_cases").over(before_window)
            + count("new_cases").over(after_window)
        ).alias("n_known"),
    )
    starts = measure_starts(read_measures(spark, data_dir))
    eligible_starts = starts.join(
        window_totals.filter(col("n_known") == 2 * days), ["country", "date"]
    )
    return eligible_starts.groupBy("measure").agg(
        count("*").alias("n_starts"),
        F.sum("before").alias("cases_before"),
        F.sum("after").alias("cases_after"),
        count_if(col("after") < col("before")).alias("n_fell"),
    )


def rebounds_with_measures(
    spark: SparkSession,
    data_dir: str,
    open_end: Day = DEFAULT_END_DATE,
    intervals_per_task: int = INTERVALS_PER_TASK,
) -> DataFrame:
    """Return each second wave with the sorted measures active on the last day of the preceding low-case period."""
    daily_cases = case_series(read_cases(spark, data_dir), *WAVE_COLUMNS)
    rebounds = checkpoint(WaveRule().rebounds(daily_cases).drop("run_start"))
    intervals = measure_intervals(
        read_measures(spark, data_dir), open_end
    ).withColumnRenamed("country", "location")
    # Merged periods never overlap, so a rebound matches each measure at most once.
    periods = merge_intervals(intervals, [*LOCATION_KEY, "measure"])
    hot_keys = find_hot_keys(intervals, LOCATION_KEY, intervals_per_task)
    active_measures = join_days_to_periods(
        rebounds, periods, LOCATION_KEY, "run_end", hot_keys
    )
    measures = sort_array(collect_list("measure")).alias("measures")
    return (
        union_by_name(rebounds, active_measures)
        .groupBy(*rebounds.columns)
        .agg(measures)
    )


def country_day_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Write one row per location and reported date with its cases, active measure count and national mobility.

    The three sources are unioned and grouped by location and date, which deduplicates reports and joins the sources
    in one shuffle. Measures are converted to start and end events and counted with a running sum.
    """
    count_columns = ("new_cases", "total_cases")
    reports = read_cases(spark, data_dir).select(
        *clean_columns(*CASE_KEY, *count_columns), lit(True).alias("reported")
    )
    periods = merge_intervals(
        measure_intervals(read_measures(spark, data_dir), open_end), COUNTRY_MEASURE_KEY
    )
    boundary_events = to_boundary_events(periods, ["country"]).withColumnRenamed(
        "country", "location"
    )
    mobility = national_rows(read_mobility(spark, data_dir)).withColumnRenamed(
        "country_region", "location"
    )
    # Pre-aggregate boundary events and mobility to one row per day, since their identical rows must not be deduplicated.
    combined = union_by_name(
        reports,
        boundary_events.groupBy(*CASE_KEY).agg(F.sum("change").alias("change")),
        mobility.groupBy(*CASE_KEY).agg(
            *[avg(category).alias(category) for category in CATEGORIES]
        ),
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in CASE_KEY
    ]
    daily = colocate_by_keys(combined, LOCATION_KEY).groupBy(*CASE_KEY).agg(*agg_exprs)
    n_measures = coalesce(
        F.sum("change").over(cumulative_window(LOCATION_KEY)), lit(0)
    ).cast("int")
    panel = daily.withColumn("n_measures", n_measures).filter("reported")
    return store(
        panel.select(*CASE_KEY, *count_columns, "n_measures", *CATEGORIES),
        output_dir,
        "country_day_panel",
    )


def country_event_timeline(
    spark: SparkSession, data_dir: str, above: int = D_DAY_CASES
) -> DataFrame:
    """Return each country's events: measure starts and ends, downward corrections, and exceeding ``above`` cases."""
    event_columns = {
        "measure_start": {"date": parse_day(col(START))},
        "measure_end": {"date": parse_day(col(END))},
    }
    measure_events = stack(
        read_measures(spark, data_dir), COUNTRY_MEASURE_KEY, "event", event_columns
    )
    reports = read_cases(spark, data_dir)
    corrections = case_days(reports.filter(col("new_cases") < 0), "new_cases")
    crossings = first_threshold_crossings(
        reports, LOCATION_KEY, "total_cases", [above]
    ).drop("threshold")
    return union_by_name(
        measure_events.filter(col("date").isNotNull()),
        corrections.toDF("country", "date", "cases").withColumn(
            "event", lit("correction")
        ),
        crossings.toDF("country", "date", "cases").withColumn(
            "event", lit("threshold")
        ),
    ).select("country", "date", "event", "measure", "cases")
