"""Answer the thirteen standard questions in one resumable run."""

import hashlib
import json
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from curvewatch.functions.dates import day
from curvewatch.functions.parsing import parse_test_count
from curvewatch.jobs import bind_arguments
from curvewatch.operators.intervals import END, START
from curvewatch.plans.cases import locations, trends, waves
from curvewatch.plans.measures import masks
from curvewatch.plans.mobility import rankings, with_cases
from curvewatch.sources.cases import case_series
from curvewatch.sources.files import StoragePath
from curvewatch.sources.readers import dataset_fingerprint, read_dataset
from curvewatch.sources.schemas import CASE_REPORTS, MOBILITY_REPORTS, RESPONSE_MEASURES
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import checkpoint, resolve_output_path

Parameters = Mapping[str, Mapping[str, object]]

INPUTS = (CASE_REPORTS, RESPONSE_MEASURES, MOBILITY_REPORTS)

# Maps each answer's output directory name, numbered in publication order, to its job.
QUESTIONS = {
    "q01_locations_in_continent": locations.locations_in_continent,
    "q02_locations_above_on_date": locations.locations_above_on_date,
    "q03_locations_below_in_period": locations.locations_below_in_period,
    "q04_locations_without_tests": locations.locations_without_tests,
    "q05_monthly_cases_global": trends.monthly_cases_global,
    "q06_monthly_cases_by_continent": trends.monthly_cases_by_continent,
    "q07_countries_with_measure": masks.countries_with_measure,
    "q08_peak_measure_periods": masks.peak_measure_periods,
    "q09_daily_cases_in_peak": masks.daily_cases_in_peak,
    "q10_flattened_curve": waves.flattened_curves,
    "q11_second_wave": waves.second_waves,
    "q12_top_mobility_change": rankings.top_mobility_change,
    "q13_mobility_after_threshold": with_cases.mobility_after_threshold,
}

# Sort keys for ordered answers. Files do not preserve row order, so the sort is applied on read.
SORT_KEYS = {
    "q04_locations_without_tests": ["location"],
    "q05_monthly_cases_global": ["year", "month"],
    "q06_monthly_cases_by_continent": ["continent", "year", "month"],
    "q08_peak_measure_periods": ["start_date"],
    "q09_daily_cases_in_peak": ["continent", "date"],
    "q12_top_mobility_change": ["category", "rank"],
    "q13_mobility_after_threshold": ["date"],
}

# Questions that only need each location's continents or min/max values from the case reports.
_LOCATION_QUESTIONS = (
    "q01_locations_in_continent",
    "q02_locations_above_on_date",
    "q03_locations_below_in_period",
    "q04_locations_without_tests",
    "q07_countries_with_measure",
    "q08_peak_measure_periods",
)


def run_all_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Write each question's answer under ``answers`` and return the manifest of questions and row counts.

    ``parameters`` maps each question to its job arguments. An answer is recorded in ``answers/manifest`` only
    after it is fully written, under a name derived from its arguments and the input file fingerprints.
    A restart therefore recomputes only incomplete or stale answers.
    """
    arguments = resolve_arguments(parameters)
    # Fingerprint before reading, so that a file arriving mid-run marks the answers as stale, not up to date.
    fingerprints = [dataset_fingerprint(spark, data_dir, dataset) for dataset in INPUTS]
    inputs = {
        dataset.name: read_dataset(spark, data_dir, dataset) for dataset in INPUTS
    }
    return QuestionRun(spark, inputs, fingerprints, output_dir, arguments).finish_all(
        concurrency
    )


def read_answer(spark: SparkSession, output_dir: str, question: str) -> DataFrame:
    """Read the stored answer to a question, applying its sort keys if it has any."""
    answer_df = TransactionalTable(
        spark, f"{resolve_output_path(spark, output_dir, 'answers')}/{question}"
    ).read()
    return (
        answer_df.orderBy(*SORT_KEYS[question]) if question in SORT_KEYS else answer_df
    )


def resolve_arguments(parameters: Parameters | None) -> Parameters:
    """Return each question's arguments with defaults applied. Raise on unknown questions or arguments."""
    parameters = parameters or {}
    unknown = sorted(set(parameters) - set(QUESTIONS))
    if unknown:
        raise ValueError(f"Unknown question(s): {', '.join(unknown)}")
    return {
        question: bind_arguments(job, parameters.get(question, {}))
        for question, job in QUESTIONS.items()
    }


class QuestionRun:
    """A single run of all questions that computes shared intermediate results once.

    The global trend is aggregated from the stored per-continent trend, the peak cases reuse the stored peak
    periods, and both wave questions share their quiet runs. Questions with incompatible arguments are computed
    independently. The location questions share one scan of the case reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Mapping[str, DataFrame],
        fingerprints: Sequence[str],
        output_dir: str | None,
        arguments: Parameters,
    ):
        self._spark = spark
        self._inputs = inputs
        self._fingerprints = fingerprints
        self._arguments = arguments
        self._folder = resolve_output_path(spark, output_dir, "answers")
        self._done, self._locks = {}, {}

    def finish_all(self, concurrency: int = 4) -> DataFrame:
        """Write all missing or stale answers and return each ``question`` with its ``n_rows``."""
        with ThreadPoolExecutor(concurrency) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(self._finish), name)
                for name in QUESTIONS
            ]
            entry_paths = [future.result() for future in futures]
        return self._spark.read.json(
            entry_paths, schema="question string, n_rows bigint"
        ).orderBy("question")

    def _once(self, key: str, compute: Callable[[], object]) -> object:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._done:
                self._done[key] = compute()
            return self._done[key]

    def _table(self, question: str) -> TransactionalTable:
        return TransactionalTable(self._spark, f"{self._folder}/{question}")

    def _finish(self, question: str) -> str:
        """Write an answer if it is missing or stale, and return the path of its manifest entry."""
        request = {"arguments": self._arguments[question], "inputs": self._fingerprints}
        request_json = json.dumps(request, sort_keys=True, default=str)
        table = self._table(question)
        digest = hashlib.sha256(request_json.encode()).hexdigest()[:16]

        def get_entry_path() -> StoragePath:
            file_name = f"{question}-v{table.manifest().version}-{digest}.json"
            return StoragePath(self._spark, f"{self._folder}/manifest/{file_name}")

        def write_if_stale() -> str:
            if not get_entry_path().exists():
                table.replace(self._compute(question))
                entry = {
                    "question": question,
                    "n_rows": table.read().count(),
                    "folder": table.live_folders()[0],
                }
                get_entry_path().create_text(
                    json.dumps(
                        entry
                        | {"order": SORT_KEYS.get(question)}
                        | json.loads(request_json)
                    )
                )
            return str(get_entry_path())

        return self._once(question, write_if_stale)

    def _stored(self, question: str) -> DataFrame:
        self._finish(question)
        return self._table(question).read()

    def _location_summary(self) -> DataFrame:
        """Aggregate the min/max values that the location questions need, per location and continent."""
        above_args = self._arguments["q02_locations_above_on_date"]
        below_args = self._arguments["q03_locations_below_in_period"]
        cases_df = self._inputs[CASE_REPORTS.name]
        date = col("date")
        total = col("total_cases")
        return cases_df.groupBy("location", "continent").agg(
            F.max(when(date == day(above_args["date"]), total)).alias(
                "highest_on_date"
            ),
            F.min(
                when(
                    date.between(day(below_args["start"]), day(below_args["end"])),
                    total,
                )
            ).alias("lowest_in_period"),
            F.max(parse_test_count(col("total_tests"))).alias("total_tests"),
        )

    def _deciding_reports(self, question: str) -> DataFrame:
        """Reshape the location summary into case reports that give ``question`` the same answer as the full input."""
        summary_df = self._once(
            "location_summary", lambda: checkpoint(self._location_summary())
        )
        job_args = self._arguments[question]
        date = lit(None)
        total = lit(None)
        match question:
            case "q02_locations_above_on_date":
                date = day(job_args["date"])
                total = col("highest_on_date")
            case "q03_locations_below_in_period":
                date = day(job_args["start"])
                total = col("lowest_in_period")
        return summary_df.withColumns(
            {"date": date, "new_cases": lit(None), "total_cases": total}
        )

    def _compute(self, question: str) -> DataFrame:
        job_args, cases_df = self._arguments[question], self._inputs[CASE_REPORTS.name]
        peak_args = self._arguments["q08_peak_measure_periods"]
        flattened_args = self._arguments["q10_flattened_curve"]
        wave_args = self._arguments["q11_second_wave"]
        rule = waves.WaveRule(
            wave_args["min_total"],
            wave_args["min_streak"],
            wave_args["days"],
            wave_args["above"],
        )
        can_share_runs = (
            flattened_args["min_total"] == rule.min_total
            and not flattened_args["break_on_gap"]
        )

        def get_quiet_runs() -> DataFrame:
            shared_rule = replace(
                rule, min_streak=min(rule.min_streak, flattened_args["min_streak"])
            )
            series_df = case_series(cases_df, *waves.WAVE_COLUMNS)
            runs_df = self._once(
                "quiet_runs", lambda: checkpoint(shared_rule.quiet_runs(series_df))
            )
            return runs_df.filter(col("length") >= job_args["min_streak"])

        match question:
            case "q05_monthly_cases_global":
                by_month = self._stored("q06_monthly_cases_by_continent").groupBy(
                    "year", "month"
                )
                return by_month.agg(F.sum("new_cases").alias("new_cases")).orderBy(
                    "year", "month"
                )
            case "q09_daily_cases_in_peak" if peak_args.items() <= job_args.items():
                periods_df = (
                    self._stored("q08_peak_measure_periods")
                    .select("start_date", "end_date")
                    .toDF(START, END)
                )
                return masks.daily_cases_in_periods(
                    cases_df, periods_df, job_args["continents"], job_args["envelope"]
                )
            case "q10_flattened_curve" if can_share_runs:
                return waves.longest_runs(get_quiet_runs())
            case "q11_second_wave" if can_share_runs:
                return rule.rebounded_locations(get_quiet_runs(), job_args["last_only"])
        if question in _LOCATION_QUESTIONS:
            cases_df = self._deciding_reports(question)
        return QUESTIONS[question](
            self._spark, {**self._inputs, CASE_REPORTS.name: cases_df}, **job_args
        )
