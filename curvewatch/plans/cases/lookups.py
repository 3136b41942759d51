"""Common queries and aggregations over the case reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    isnan,
    lit,
    make_ym_interval,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from curvewatch.functions.dates import Day, day, month_start
from curvewatch.operators.day_sets import (
    collapse_days,
    compute_date_coverage,
    date_bounds,
    build_date_spine,
)
from curvewatch.operators.intervals import rename_to_period_columns
from curvewatch.operators.series import forward_sum, streak_runs, trend, with_streak
from curvewatch.sources.cases import (
    CASE_COLUMNS,
    CASE_KEY,
    LOCATION_KEY,
    case_days,
    case_series,
    clean_columns,
    continent_case_days,
    known_case_counts,
    read_cases,
)
from curvewatch.sources.documents import current_documents, read_document_lines


def delivered_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw case reports after validating their columns."""
    return read_cases(spark, data_dir)


def current_case_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid JSON document per location and date as a row, with null for missing fields."""
    return current_documents(
        read_document_lines(spark, data_dir),
        *[c for c in CASE_COLUMNS if c not in CASE_KEY],
    )


def reports_on_date(
    spark: SparkSession, data_dir: str, date: Day = "2020-04-01"
) -> DataFrame:
    """Return each location's case counts on the given date."""
    return case_days(
        read_cases(spark, data_dir).filter(col("date") == day(date)),
        "new_cases",
        "total_cases",
    )


def reports_on_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's case counts on the latest date in the table."""
    reports = read_cases(spark, data_dir)
    _, max_date = date_bounds(reports)
    return case_days(
        reports.filter(col("date") == max_date), "new_cases", "total_cases"
    )


def downward_corrections(
    spark: SparkSession, data_dir: str, min_correction: int = 1
) -> DataFrame:
    """Return reports with a negative correction of at least ``min_correction`` cases."""
    return case_days(
        read_cases(spark, data_dir).filter(col("new_cases") <= -min_correction),
        "new_cases",
    )


def implausible_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with more new cases than total cases, or with new cases but zero total tests."""
    cleaned = read_cases(spark, data_dir).select(
        clean_columns(*CASE_KEY, "new_cases", "total_cases", "total_tests")
    )
    new_cases = col("new_cases")
    return cleaned.filter(
        (new_cases > col("total_cases")) | ((new_cases > 0) & (col("total_tests") == 0))
    ).distinct()


def summable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw daily counts without NaN, which propagates through sums. Nulls are kept, since sums ignore them."""
    return (
        read_cases(spark, data_dir)
        .filter(~isnan("new_cases"))
        .select(*CASE_KEY, "new_cases")
        .distinct()
    )


def reported_test_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed ``total_tests`` for reports where the raw string is numeric."""
    cleaned = read_cases(spark, data_dir).select(
        clean_columns(*CASE_KEY, "total_tests")
    )
    return cleaned.filter(col("total_tests").isNotNull()).distinct()


def testing_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative tests per case for days with a positive case total; null if the test total is missing."""
    daily_cases = case_days(
        read_cases(spark, data_dir).filter(col("total_cases") > 0),
        "total_cases",
        "total_tests",
    )
    ratio = col("total_tests") / col("total_cases")
    return daily_cases.select(
        col("location").alias("country"), "date", ratio.alias("tests_per_case")
    )


def cases_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases per location, returning 0 if all counts are missing."""
    series = case_series(read_cases(spark, data_dir), "new_cases")
    return series.groupBy("location").agg(
        coalesce(F.sum("new_cases"), lit(0)).alias("new_cases")
    )


def known_values_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's reports and the non-null values in each of the three metric columns."""
    metric_cols = ("new_cases", "total_cases", "total_tests")
    non_null_counts = [count(name).alias(f"n_{name}") for name in metric_cols]
    series = case_series(read_cases(spark, data_dir), *metric_cols)
    return series.groupBy("location").agg(
        count("*").alias("n_reports"), *non_null_counts
    )


def days_with_and_without_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with and without new cases per location. A missing count is treated as no cases."""
    kind = (
        when(col("new_cases") > 0, "with_cases")
        .otherwise("without_cases")
        .alias("kind")
    )
    series = case_series(read_cases(spark, data_dir), "new_cases")
    return series.groupBy("location", kind).agg(count("*").alias("n_days"))


def latest_totals(reports: DataFrame) -> DataFrame:
    """Return each location's latest non-null case total and its date."""
    reports_with_total = reports.filter(col("total_cases").isNotNull())
    latest_total = max_by("total_cases", "date").alias("total_cases")
    return reports_with_total.groupBy("location").agg(
        F.max("date").alias("date"), latest_total
    )


def locations_by_latest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations sorted by latest case total in descending order."""
    return latest_totals(read_cases(spark, data_dir)).orderBy(
        desc("total_cases"), "location"
    )


def locations_per_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations by the size band of their latest case total, including empty bands."""
    bands = spark.sql(
        "VALUES (0, 'small'), (1, 'medium'), (2, 'large'), (3, 'huge') AS bands(step, band)"
    )
    # Band thresholds increase by a factor of 100.
    band_index = sum(
        (col("total_cases") >= 100**power).cast("int") for power in (1, 2, 3)
    )
    counts = (
        latest_totals(read_cases(spark, data_dir))
        .groupBy(band_index.alias("step"))
        .count()
    )
    return bands.join(counts, "step", "left").select(
        "band", coalesce("count", lit(0)).alias("n_locations")
    )


def straight_line_projections(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Linearly extrapolate each location's case total ``days`` days past its latest complete report."""
    reports = known_case_counts(read_cases(spark, data_dir)).filter(
        col("total_cases").isNotNull()
    )
    projected_total = max_by(
        col("total_cases") + days * col("new_cases"), "date"
    ).alias("projected_total")
    cleaned = reports.select(clean_columns(*CASE_KEY, "new_cases", "total_cases"))
    return cleaned.groupBy("location").agg(
        F.max("date").alias("latest_date"), projected_total
    )


def days_between_milestones(
    spark: SparkSession, data_dir: str, lower: int = 50, upper: int = 10_000
) -> DataFrame:
    """Count the days between each location first exceeding ``lower`` and first exceeding ``upper`` total cases."""
    upper_date = F.min(when(col("total_cases") > upper, col("date")))
    above_lower = read_cases(spark, data_dir).filter(col("total_cases") > lower)
    return (
        above_lower.groupBy("location")
        .agg(datediff(upper_date, F.min("date")).alias("n_days"))
        .dropna()
    )


def daily_cases_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases per continent and day over the full date range, ordered by continent and date."""
    daily_cases = continent_case_days(read_cases(spark, data_dir))
    return trend(daily_cases, "new_cases", "day", by=["continent"])


def weekday_cases_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases per continent and ``weekday`` (0 is Monday) to show weekly seasonality in reporting."""
    daily_cases = continent_case_days(read_cases(spark, data_dir))
    group_key = struct("continent", weekday("date").alias("weekday")).alias("key")
    return (
        daily_cases.groupBy(group_key)
        .agg(F.sum("new_cases").alias("new_cases"))
        .select("key.*", "new_cases")
    )


def reports_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting locations per calendar day, including days with no reports."""
    reports = read_cases(spark, data_dir)
    daily_counts = build_date_spine(reports).join(
        case_days(reports).groupBy("date").count(), "date", "left"
    )
    return daily_counts.select("date", coalesce("count", lit(0)).alias("n_locations"))


def monthly_reporting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports for every location and month in the table's date range, filling empty months with 0."""
    reports = read_cases(spark, data_dir)
    monthly_counts = (
        case_series(reports)
        .groupBy("location", month_start(col("date")).alias("month_start"))
        .count()
    )
    counts_map = map_from_entries(collect_list(struct("month_start", "count"))).alias(
        "by_month"
    )
    min_date, max_date = date_bounds(reports)
    month_spine = sequence(
        month_start(min_date), max_date, make_ym_interval(months=lit(1))
    )
    grid = (
        monthly_counts.groupBy("location")
        .agg(counts_map)
        .withColumn("calendar", month_spine)
    )
    n_reports = coalesce(try_element_at("by_month", "month_start"), lit(0)).alias(
        "n_reports"
    )
    return grid.withColumn("month_start", explode("calendar")).select(
        "location", "month_start", n_reports
    )


def reporting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the number of reporting days and the minimum and maximum locations per reporting day."""
    daily_counts = case_days(read_cases(spark, data_dir)).groupBy("date").count()
    return daily_counts.agg(
        count("*").alias("n_days"),
        F.min("count").alias("fewest"),
        F.max("count").alias("most"),
    )


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's periods of consecutive reporting days."""
    return rename_to_period_columns(
        collapse_days(read_cases(spark, data_dir), LOCATION_KEY)
    )


def absent_days_by_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations and their missing reporting days, grouped by the month of their first report."""
    coverage = compute_date_coverage(read_cases(spark, data_dir), LOCATION_KEY)
    return coverage.groupBy(month_start(col("first_date")).alias("first_month")).agg(
        count("*").alias("n_locations"),
        F.sum(col("span_days") - col("observed_days")).alias("absent_days"),
    )


def zero_case_streaks(
    spark: SparkSession, data_dir: str, break_on_gap: bool = True
) -> DataFrame:
    """Add the running count of consecutive zero-case days to each report."""
    series = case_series(read_cases(spark, data_dir), "new_cases")
    return with_streak(
        series, LOCATION_KEY, col("new_cases") == 0, break_on_gap=break_on_gap
    )


def cases_in_coming_days(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Sum new cases over the ``days`` calendar days after each report, ignoring missing counts."""
    series = case_series(read_cases(spark, data_dir), "new_cases")
    return series.select(
        *CASE_KEY, forward_sum("new_cases", LOCATION_KEY, days).alias("cases_ahead")
    )


def sustained_transmission_runs(
    spark: SparkSession, data_dir: str, threshold: int = 100, min_length: int = 14
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive reports, each with more than ``threshold`` new cases."""
    series = case_series(read_cases(spark, data_dir), "new_cases")
    return streak_runs(series, LOCATION_KEY, col("new_cases") > threshold, min_length)
