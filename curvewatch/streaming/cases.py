"""Streaming trends and alerts over case reports, tolerant of late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, max_by, min_by, month, when, year

from curvewatch.operators.series import collect_series
from curvewatch.plans.cases.locations import D_DAY_CASES
from curvewatch.plans.cases.waves import (
    OUTBREAK_CASES,
    QUIET_DAYS,
    WAVE_COLUMNS,
    WaveRule,
)
from curvewatch.sources.cases import (
    CASE_KEY,
    LOCATION_KEY,
    clean_columns,
    has_continent,
)
from curvewatch.sources.schemas import CASE_REPORTS
from curvewatch.sources.workspace import checkpoint, resolve_output_path
from curvewatch.streaming.inputs import (
    DEFAULT_BATCHES,
    deduplicate_stream,
    stream_dataset,
)
from curvewatch.streaming.live import (
    StreamingResult,
    accumulate_stream_sums,
    upsert_stream,
)
from curvewatch.streaming.runs import maintain_streak_runs


def live_monthly_cases(reports: DataFrame, path: str) -> StreamingResult:
    """Aggregate a stream of raw case reports into report counts and new cases per continent and month."""

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        month_columns = [year("date").alias("year"), month("date").alias("month")]
        return batch_df.select(
            "continent", *month_columns, lit(1).alias("n_reports"), "new_cases"
        )

    cleaned_df = reports.filter(has_continent()).select(
        clean_columns(*CASE_KEY, "continent", "new_cases")
    )
    return accumulate_stream_sums(
        deduplicate_stream(cleaned_df),
        path,
        ["continent", "year", "month"],
        compute_deltas,
    )


def live_threshold_alerts(
    reports: DataFrame, path: str, above: int = D_DAY_CASES
) -> StreamingResult:
    """Track each location's first date above a case threshold and its latest total. Neither needs deduplication."""
    date_above_threshold = when(col("total_cases") > above, col("date"))
    location_stats = (
        reports.filter(col("total_cases").isNotNull())
        .groupBy("location")
        .agg(
            F.min(date_above_threshold).alias("first_date"),
            min_by("total_cases", date_above_threshold).alias("first_total"),
            F.max("date").alias("latest_date"),
            max_by("total_cases", "date").alias("latest_total"),
        )
    )
    return upsert_stream(
        location_stats.filter(col("first_date").isNotNull()), path, LOCATION_KEY
    )


def live_second_waves(
    reports: DataFrame, path: str, rule: WaveRule = WaveRule()
) -> StreamingResult:
    """Detect rebounds after quiet runs, updating alerts when a late report extends, splits or invalidates a run.

    The state holds each location's series, one entry per day. Locations updated in a micro-batch are
    re-evaluated with the batch rule, and their stored alert lists are overwritten, possibly with empty ones.
    """

    def compute_alerts(updated_df: DataFrame) -> DataFrame:
        updated_df = checkpoint(updated_df)
        rebounds = rule.rebounds(updated_df.select("location", inline("series")))
        alerts_df = collect_series(rebounds, LOCATION_KEY).withColumnRenamed(
            "series", "alerts"
        )
        return updated_df.select("location").join(alerts_df, "location", "left")

    series = collect_series(
        reports.select(clean_columns(*CASE_KEY, *WAVE_COLUMNS)),
        LOCATION_KEY,
        ordered=False,
    )
    return upsert_stream(
        series,
        path,
        LOCATION_KEY,
        compute_alerts,
        lambda df: df.select("location", inline("alerts")),
    )


def stream_monthly_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the stored monthly trend per continent from the available case reports."""
    path = resolve_output_path(spark, output_dir, "live_monthly_cases")
    return live_monthly_cases(
        stream_dataset(spark, data_dir, CASE_REPORTS, path, batches), path
    ).catch_up()


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    above: int = D_DAY_CASES,
) -> DataFrame:
    """Incrementally update the stored case threshold alerts. A late report can move a location's first date earlier."""
    path = resolve_output_path(spark, output_dir, "live_threshold_alerts")
    return live_threshold_alerts(
        stream_dataset(spark, data_dir, CASE_REPORTS, path, batches), path, above
    ).catch_up()


def stream_second_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the stored second-wave alerts, retracting any that late reports invalidate."""
    path = resolve_output_path(spark, output_dir, "live_second_waves")
    return live_second_waves(
        stream_dataset(spark, data_dir, CASE_REPORTS, path, batches), path
    ).catch_up()


def stream_zero_case_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    min_total: int = OUTBREAK_CASES,
    min_streak: int = QUIET_DAYS,
    break_on_gap: bool = False,
) -> DataFrame:
    """Incrementally update the stored runs of reports with no new cases. Late reports can extend, merge or split runs.

    These runs determine whether a curve counts as flattened. Reports below ``min_total`` cases are excluded.
    A null count ends a run, while a missing date ends it only if ``break_on_gap`` is set.
    """
    path = resolve_output_path(spark, output_dir, "live_quiet_runs")
    outbreak_df = stream_dataset(spark, data_dir, CASE_REPORTS, path, batches).filter(
        col("total_cases") >= min_total
    )
    return maintain_streak_runs(
        outbreak_df, path, "location", col("new_cases") == 0, min_streak, break_on_gap
    ).catch_up()
