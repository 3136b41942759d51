"""Mobility reporting coverage by area, date and category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    last,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from curvewatch.operators.partitioning import colocate_by_keys, distinct_by
from curvewatch.operators.reshape import aggregate_and_unpivot
from curvewatch.operators.series import date_ordered_window, cumulative_window
from curvewatch.sources.mobility import (
    AREA_KEY,
    AREA_DAY_KEY,
    area_columns,
    has_valid_percent,
    raw_value,
    read_mobility,
    typed_mobility,
)
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import store

# Sentinel for a day with conflicting values. Valid values have at most nine digits, so it cannot collide.
_DIFFERING = 10**9


def mobility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each area's date range, observed days, days with conflicting rows and unreported categories."""
    rows = read_mobility(spark, data_dir).select(
        *area_columns(), "date", *map(raw_value, CATEGORIES)
    )
    deduplicated = distinct_by(rows, AREA_KEY)
    daily_flags = deduplicated.groupBy(*AREA_DAY_KEY).agg(
        (count("*") > 1).alias("conflict"),
        *[
            bool_or(has_valid_percent(category)).alias(category)
            for category in CATEGORIES
        ],
    )
    unreported = [
        when(count_if(category) == 0, category) for category in sorted(CATEGORIES)
    ]
    return daily_flags.groupBy(*AREA_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (datediff(F.max("date"), F.min("date")) + 1).alias("span_days"),
        count("*").alias("observed_days"),
        count_if("conflict").alias("conflict_days"),
        array_compact(array(*unreported)).alias("unreported"),
    )


def stuck_mobility_series(
    spark: SparkSession, data_dir: str, min_span_days: int = 28, min_readings: int = 14
) -> DataFrame:
    """Find constant-value runs of at least ``min_span_days`` days, which likely indicate a stale feed.

    A run needs valid values on at least ``min_readings`` days. A day with no valid value does not end it, but a
    day with conflicting values does. Categories stay in wide format, so each area's rows are sorted only once.
    """
    date_window = date_ordered_window(AREA_KEY)
    running_window = cumulative_window(AREA_KEY)

    def aggregate_daily_value(category: str) -> Column:
        min_value = F.min(category)
        max_value = F.max(category)
        return (
            when(min_value != max_value, _DIFFERING)
            .otherwise(min_value)
            .alias(category)
        )

    def differs_from(offset_function: str, category: str) -> Column:
        adjacent_value = expr(f"{offset_function}({category}) IGNORE NULLS").over(
            date_window
        )
        return isnotnull(category) & ~col(category).eqNullSafe(adjacent_value)

    def mark_run_start(category: str) -> Column:
        start = struct("date", count(category).over(running_window).alias("number"))
        return when(differs_from("lag", category), start)

    def summarize_completed_run(category: str) -> Column:
        start = last(f"opening_{category}", ignorenulls=True).over(running_window)
        n_readings = count(category).over(running_window) - start["number"] + 1
        meets_thresholds = (datediff("date", start["date"]) + 1 >= min_span_days) & (
            n_readings >= min_readings
        )
        run = struct(
            lit(category).alias("category"),
            col(category).alias("stuck_at"),
            start["date"].alias("first_date"),
            col("date").alias("last_date"),
            n_readings.alias("n_readings"),
        )
        return when(
            meets_thresholds
            & differs_from("lead", category)
            & (col(category) != _DIFFERING),
            run,
        )

    rows = colocate_by_keys(typed_mobility(read_mobility(spark, data_dir)), AREA_KEY)
    daily_values = rows.groupBy(*AREA_DAY_KEY).agg(
        *map(aggregate_daily_value, CATEGORIES)
    )
    with_starts = daily_values.withColumns(
        {f"opening_{category}": mark_run_start(category) for category in CATEGORIES}
    )
    runs = with_starts.select(
        *AREA_KEY, array(*map(summarize_completed_run, CATEGORIES)).alias("stretches")
    )
    return runs.select(*AREA_KEY, inline("stretches")).filter(isnotnull("category"))


def daily_area_sketches(mobility: DataFrame, precision: int) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of reporting areas per ``category`` and ``date``, dropping empty sketches."""
    area_hash = xxhash64(*[coalesce(name, lit("")) for name in AREA_KEY])
    reporting_areas = mobility.withColumns(
        {
            category: when(has_valid_percent(category), area_hash)
            for category in CATEGORIES
        }
    )
    sketches = {
        category: {"sketch": hll_sketch_agg(category, precision)}
        for category in CATEGORIES
    }
    return aggregate_and_unpivot(
        reporting_areas, ["date"], "category", sketches
    ).filter(hll_sketch_estimate("sketch") > 0)


def areas_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct areas per category by day, by month and overall (``all``)."""
    date_str = col("date").cast("string")
    periods = sketches.withColumn(
        "period", explode(array(date_str, substring(date_str, 1, 7), lit("all")))
    )
    return periods.groupBy("category", "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_areas")
    )


def approx_reporting_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    precision: int = 14,
) -> DataFrame:
    """Estimate the number of distinct areas reporting each category per day, per month and overall.

    Daily sketches are stored in ``area_sketches`` and rolled up for longer periods. Each
    sketch has ``2 ** precision`` buckets; the default gives a standard error of 0.8%.
    """
    sketches = daily_area_sketches(read_mobility(spark, data_dir), precision)
    return areas_per_period(store(sketches, output_dir, "area_sketches"))
