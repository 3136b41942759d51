"""Mobility trends over time at area and country level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    isnull,
    month,
    percentile_approx,
    try_divide,
    when,
    year,
)

from curvewatch.functions.dates import month_start
from curvewatch.operators.ordering import add_global_row_number
from curvewatch.operators.quantiles import histogram_summary
from curvewatch.operators.reshape import aggregate_and_unpivot
from curvewatch.operators.seasonality import decompose_weekly
from curvewatch.operators.series import interpolate_days, streak_runs
from curvewatch.sources.mobility import (
    AREA_KEY,
    AREA_DAY_KEY,
    COUNTRY_DAY_KEY,
    is_national,
    mobility_rows,
    read_mobility,
    valid_category_rows,
    typed_mobility,
)
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import store
from curvewatch.sources.workspace import checkpoint

# Spark zero-pads part file numbers to five digits, so names only sort correctly up to this many files.
_MAX_ORDERED_FILES = 100_000
# Tolerance for floating-point error when linear interpolation crosses zero.
_EPSILON = 1e-9


def mobility_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each area's monthly means, numbered by area and month, to files whose names sort in that order."""
    rows = mobility_rows(read_mobility(spark, data_dir))
    monthly_means = rows.groupBy(
        *AREA_KEY, year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        *[avg(category).alias(category) for category in CATEGORIES],
    )
    # Checkpoint so that sampling for range partitioning does not rerun the deduplication.
    monthly_means = checkpoint(monthly_means)
    numbered = add_global_row_number(
        monthly_means, [*AREA_KEY, "year", "month"], "position", monthly_means.count()
    )
    numbered = numbered.select("position", *monthly_means.columns)
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_ORDERED_FILES:
        numbered = numbered.repartitionByRange(
            _MAX_ORDERED_FILES, "position"
        ).sortWithinPartitions("position")
    return store(numbered, output_dir, "mobility_monthly_trend")


def fill_mobility_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily means over each area's full date range, interpolating missing and unparseable values.

    ``estimated`` lists a row's interpolated categories. Values are not extrapolated, so a category stays null
    before its first valid value and after its last.
    """
    means = [avg(category).alias(category) for category in CATEGORIES]
    daily_means = (
        mobility_rows(read_mobility(spark, data_dir)).groupBy(*AREA_DAY_KEY).agg(*means)
    )
    interpolated = interpolate_days(daily_means, AREA_KEY, CATEGORIES)

    filled = {category: col(f"filled_{category}") for category in CATEGORIES}
    values = [
        when(F.abs(value) <= _EPSILON, 0.0).otherwise(value).alias(name)
        for name, value in filled.items()
    ]
    estimated = [
        when(isnull(name) & filled[name].isNotNull(), name)
        for name in sorted(CATEGORIES)
    ]
    return interpolated.select(
        *AREA_DAY_KEY, *values, array_compact(array(*estimated)).alias("estimated")
    )


def decompose_mobility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily means per area and category into trend, weekly seasonality and remainder.

    Visits vary widely between weekdays and weekends, which is easily mistaken for a change in trend.
    Values are not interpolated, so the trend requires a complete centered seven-day window.
    """
    means = [avg(category).alias(category) for category in CATEGORIES]
    daily_means = (
        mobility_rows(read_mobility(spark, data_dir)).groupBy(*AREA_DAY_KEY).agg(*means)
    )
    components = decompose_weekly(daily_means, AREA_KEY, CATEGORIES, "category")
    return components.select(
        *AREA_KEY,
        "category",
        "date",
        "observed",
        "trend",
        "weekday_effect",
        "remainder",
    )


def low_mobility_spells(
    spark: SparkSession,
    data_dir: str,
    category: str = "retail_and_recreation",
    at_most: int = -40,
    min_days: int = 14,
) -> DataFrame:
    """Find each area's runs of at least ``min_days`` consecutive days with a value of ``at_most`` or lower."""
    is_low = col(category) <= at_most
    low_rows = typed_mobility(read_mobility(spark, data_dir), [category]).filter(is_low)
    low_days = low_rows.groupBy(*AREA_DAY_KEY).agg(F.min(category).alias(category))
    min_value = F.min(category).alias("lowest")
    runs = streak_runs(
        low_days, AREA_KEY, is_low, min_days, break_on_gap=True, aggregates=[min_value]
    )
    return runs.withColumnsRenamed(
        {"run_start": "start_date", "run_end": "end_date", "length": "n_days"}
    )


def regional_mobility_spread(
    spark: SparkSession, data_dir: str, category: str = "workplaces"
) -> DataFrame:
    """Compute the min, exact median and max of sub-region values per country and day, plus the national value."""
    histogram = (
        valid_category_rows(read_mobility(spark, data_dir), category)
        .groupBy(*COUNTRY_DAY_KEY, "value")
        .agg(
            count_if(~is_national()).alias("n_local"),
            count_if(is_national()).alias("n_national"),
        )
    )
    national_mean = try_divide(
        F.sum(col("value") * col("n_national")), F.sum("n_national")
    ).alias("national")
    return histogram_summary(
        histogram, COUNTRY_DAY_KEY, "value", "n_local", [national_mean]
    ).filter(col("n_values") > 0)


def approx_mobility_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 500
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles per country, month and category, without deduplicating rows.

    Each percentile is an observed value with a relative rank error of at most ``1 / accuracy``. The sketches are
    built before the shuffle and have a bounded size regardless of a country's row count.
    """
    rows = typed_mobility(read_mobility(spark, data_dir)).withColumn(
        "month_start", month_start(col("date"))
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    sketches = {
        name: {
            "n_values": count(name),
            "quantiles": percentile_approx(name, [*probabilities.values()], accuracy),
        }
        for name in CATEGORIES
    }
    summaries = aggregate_and_unpivot(
        rows, ["country_region", "month_start"], "category", sketches
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(probabilities)
    }
    return (
        summaries.filter(col("n_values") > 0).withColumns(quantiles).drop("quantiles")
    )
