"""Detect flattened curves and second waves from runs of zero-case days."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, date_add, lit, max_by

from curvewatch.operators.day_sets import collapse_days
from curvewatch.operators.intervals import END, START, interval_length_days
from curvewatch.operators.series import (
    forward_sum,
    is_last_run,
    streak_runs,
    with_streak,
)
from curvewatch.sources.cases import LOCATION_KEY, case_series, read_cases
from curvewatch.sources.documents import current_documents, read_document_lines
from curvewatch.sources.stored import store
from curvewatch.sources.work_tables import WorkTable

# An outbreak starts at 50 total cases. A zero-case run requires 14 consecutive reports with no new cases,
# and a rebound requires more than 50 cases in the following 7 days.
OUTBREAK_CASES = 50
QUIET_DAYS = 14
FOLLOW_UP_DAYS = 7
REBOUND_CASES = 50

WAVE_COLUMNS = ("new_cases", "total_cases")


def _has_zero_new_cases() -> Column:
    return col("new_cases") == 0


@dataclass(frozen=True)
class WaveRule:
    """Thresholds for detecting zero-case runs and rebounds in a case series with ``WAVE_COLUMNS``.

    A zero-case run is at least ``min_streak`` consecutive reports of zero new cases, among the reports whose
    total is at least ``min_total``. A null count ends a run; a date gap does not. A run rebounds
    if the following ``days`` calendar days total more than ``above`` cases.
    """

    min_total: int = OUTBREAK_CASES
    min_streak: int = QUIET_DAYS
    days: int = FOLLOW_UP_DAYS
    above: int = REBOUND_CASES

    def quiet_runs(
        self, series: DataFrame, aggregates: Sequence[Column] = ()
    ) -> DataFrame:
        """Return one row per zero-case run, with ``cases_after`` and any ``aggregates`` over its rows."""
        # Sum before filtering, because follow-up days count even if their total is below min_total.
        with_followup = series.withColumn(
            "cases_after", forward_sum("new_cases", LOCATION_KEY, self.days)
        )
        cases_after_run = max_by("cases_after", "date").alias("cases_after")
        outbreak_reports = with_followup.filter(col("total_cases") >= self.min_total)
        aggregates = [cases_after_run, *aggregates]
        return streak_runs(
            outbreak_reports,
            LOCATION_KEY,
            _has_zero_new_cases(),
            self.min_streak,
            aggregates=aggregates,
        )

    def has_rebounded(self) -> Column:
        """Return whether a ``quiet_runs`` row rebounds; false if there are no follow-up counts."""
        return coalesce(col("cases_after") > self.above, lit(False))

    def rebounds(self, series: DataFrame) -> DataFrame:
        """Return the zero-case runs that rebound, with their follow-up cases as ``next_week_cases``."""
        return (
            self.quiet_runs(series)
            .filter(self.has_rebounded())
            .withColumnRenamed("cases_after", "next_week_cases")
        )

    def rebounded_locations(
        self, runs: DataFrame, last_only: bool = False
    ) -> DataFrame:
        """Return locations that rebound after any of their ``quiet_runs`` or, with ``last_only``, the latest one."""
        if last_only:
            runs = runs.withColumn("is_last", is_last_run(LOCATION_KEY)).filter(
                "is_last"
            )
        return runs.filter(self.has_rebounded()).select("location").distinct()


def longest_runs(runs: DataFrame) -> DataFrame:
    """Return the length of each location's longest run as ``longest_streak``."""
    return runs.groupBy("location").agg(F.max("length").alias("longest_streak"))


def add_wave_features(series: DataFrame) -> DataFrame:
    """Add each day's current zero-case streak and the sum of new cases over the next seven days."""
    streaks = with_streak(
        series, LOCATION_KEY, _has_zero_new_cases(), "consecutive_zero_cases"
    )
    return streaks.withColumn(
        "total_cases_7_days", forward_sum("new_cases", LOCATION_KEY, 7)
    )


def classify_waves(
    enriched: DataFrame, min_total: int, min_streak: int, above: int
) -> DataFrame:
    """Return ``longest_streak`` and a ``second_wave`` flag for each location with a qualifying zero-case streak.

    Expects the output of ``add_wave_features``.
    """
    streak = col("consecutive_zero_cases")
    is_rebound = (streak > min_streak) & (col("total_cases_7_days") > above)
    return (
        enriched.filter((col("total_cases") >= min_total) & (streak >= min_streak))
        .groupBy("location")
        .agg(
            F.max(streak).alias("longest_streak"),
            (count_if(is_rebound) > 0).alias("second_wave"),
        )
    )


def flattened_curves(
    spark: SparkSession,
    data_dir: str,
    min_total: int = OUTBREAK_CASES,
    min_streak: int = QUIET_DAYS + 1,
    break_on_gap: bool = False,
) -> DataFrame:
    """Return each location's longest zero-case run after an outbreak, if it has at least ``min_streak`` reports."""
    outbreak_reports = read_cases(spark, data_dir).filter(
        col("total_cases") >= min_total
    )
    runs = streak_runs(
        case_series(outbreak_reports, "new_cases"),
        LOCATION_KEY,
        _has_zero_new_cases(),
        min_streak,
        break_on_gap,
    )
    return longest_runs(runs)


def second_waves(
    spark: SparkSession,
    data_dir: str,
    min_total: int = OUTBREAK_CASES,
    min_streak: int = QUIET_DAYS,
    days: int = FOLLOW_UP_DAYS,
    above: int = REBOUND_CASES,
    last_only: bool = False,
) -> DataFrame:
    """Find locations where cases rebounded after any zero-case run or, with ``last_only``, after the latest one."""
    rule = WaveRule(min_total, min_streak, days, above)
    runs = rule.quiet_runs(case_series(read_cases(spark, data_dir), *WAVE_COLUMNS))
    return rule.rebounded_locations(runs, last_only)


def last_run_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_total: int = OUTBREAK_CASES,
    min_streak: int = QUIET_DAYS,
    days: int = 8,
    above: int = REBOUND_CASES,
) -> DataFrame:
    """Write the follow-up window of each location's latest zero-case run, with its cases and a second-wave flag."""
    rule = WaveRule(min_total, min_streak, days, above)
    runs = rule.quiet_runs(case_series(read_cases(spark, data_dir), *WAVE_COLUMNS))
    followup_windows = runs.groupBy("location").agg(
        date_add(F.max("run_end"), 1),
        date_add(F.max("run_end"), days),
        F.max("length"),
        max_by("cases_after", "run_end"),
        max_by(rule.has_rebounded(), "run_end"),
    )
    schema = "location string, start_date date, end_date date, longest_streak int, window_cases bigint, second_wave boolean"
    with WorkTable(spark, output_dir, "followup_windows", schema) as table:
        table.insert(followup_windows)
    return table.read()


def zero_case_runs(
    spark: SparkSession, data_dir: str, min_days: int = QUIET_DAYS
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive calendar days on which a location reported zero new cases."""
    periods = collapse_days(
        read_cases(spark, data_dir).filter(_has_zero_new_cases()), LOCATION_KEY
    )
    runs = periods.withColumn("length", interval_length_days()).withColumnsRenamed(
        {START: "run_start", END: "run_end"}
    )
    return runs.filter(col("length") >= min_days).withColumn(
        "is_last", is_last_run(LOCATION_KEY)
    )


def enrich_case_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily case series as JSON documents enriched with the zero-case streak and the next week's cases."""
    return store(
        add_wave_features(case_series(read_cases(spark, data_dir), *WAVE_COLUMNS)),
        output_dir,
        "enriched_cases",
        "json",
    )


def waves_from_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_total: int = OUTBREAK_CASES,
    min_streak: int = QUIET_DAYS,
    above: int = REBOUND_CASES,
) -> DataFrame:
    """Write an enriched copy of the JSON export, then detect flattened curves and second waves in it.

    Each document is evaluated on its own fields, so a streak includes the days before the outbreak, and a
    second wave can be detected on any day after the first ``min_streak`` days of a run, not only the last.
    """
    documents = current_documents(read_document_lines(spark, data_dir), *WAVE_COLUMNS)
    enriched = store(
        add_wave_features(documents), output_dir, "enriched_documents", "json"
    )
    return classify_waves(enriched, min_total, min_streak, above)
