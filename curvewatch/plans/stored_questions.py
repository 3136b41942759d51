"""Answer the standard questions from tables materialized by other jobs instead of from raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date
from pyspark.sql.types import StructType

from curvewatch.operators.intervals import END, START
from curvewatch.operators.reshape import union_by_name
from curvewatch.plans.cases import waves
from curvewatch.plans.cases.trends import COMPARED_CONTINENTS
from curvewatch.plans.loading.store import (
    open_store,
    compact_stored_cases,
    get_store_fingerprints,
    update_store,
)
from curvewatch.plans.measures.masks import daily_cases_in_periods, stage_mask_days
from curvewatch.plans.questions import (
    INPUTS,
    QUESTIONS,
    Parameters,
    QuestionRun,
    resolve_arguments,
    read_answer,
)
from curvewatch.sources.cases import read_cases
from curvewatch.sources.mobility import COUNTRY_DAY_KEY, EVERYDAY_CATEGORIES
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import checkpoint, resolve_output_root

# Common schema of the combined answers table, and the mapping from per-answer columns to it.
_ALL_ANSWERS_SCHEMA = "question string, name string, date date, end_date date, category string, rank int, value double"
_ANSWER_COLUMN_RENAMES = {
    **dict.fromkeys(("location", "country", "country_region", "continent"), "name"),
    **dict.fromkeys(("new_cases", "n_active", "longest_streak", "score"), "value"),
    "start_date": "date",
}


def refresh_answers(
    spark: SparkSession, store_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Refresh the answers under ``store_dir`` from the tables stored there, and return their manifest.

    No other input is read. An answer is recomputed if any of the tables was written after it.
    """
    compact_stored_cases(spark, store_dir)
    fingerprints = get_store_fingerprints(spark, store_dir)
    tables = open_store(spark, store_dir)
    inputs = {dataset.name: read_dataset(spark, tables, dataset) for dataset in INPUTS}
    return QuestionRun(
        spark, inputs, fingerprints, store_dir, resolve_arguments(parameters)
    ).finish_all()


def answer_questions_from_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Load the datasets, apply all revisions and releases, and answer the thirteen questions from the stored tables.

    Each answer is stored with its own schema. The result is the union of all answers in a common schema,
    with the post-threshold mobility unpivoted to one row per category.
    """
    arguments = resolve_arguments(parameters)
    store_dir = resolve_output_root(spark, output_dir)
    update_store(spark, data_dir, store_dir)
    refresh_answers(spark, store_dir, arguments)
    answers = [
        _to_common_schema(read_answer(spark, store_dir, question), question)
        for question in QUESTIONS
    ]
    return union_by_name(*answers).to(StructType.fromDDL(_ALL_ANSWERS_SCHEMA))


def answer_questions_from_work_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_total: int = waves.OUTBREAK_CASES,
    min_streak: int = waves.QUIET_DAYS,
    above: int = waves.REBOUND_CASES,
) -> DataFrame:
    """Answer the two mask and the two wave questions from the ``mask_days`` and ``enriched_cases`` tables.

    Existing tables under ``output_dir`` are reused as is; each is built only if it has no committed version.
    ``q08`` rows are the peak days, ``q09`` the daily cases from the first peak day to the last, ``q10`` the
    flattened curves with their longest streak, and ``q11`` the second waves.
    """
    output_root = resolve_output_root(spark, output_dir)
    mask_days_table = TransactionalTable(spark, f"{output_root}/mask_days")
    enriched_table = TransactionalTable(spark, f"{output_root}/enriched_cases", "json")
    for table, build in (
        (mask_days_table, stage_mask_days),
        (enriched_table, waves.enrich_case_series),
    ):
        if not table.exists():
            build(spark, data_dir, output_root)

    daily_df = checkpoint(
        mask_days_table.read().groupBy("date").agg(count("*").alias("n_active"))
    )
    peak_df = daily_df.filter(
        col("n_active") == daily_df.agg(F.max("n_active")).scalar()
    )
    periods_df = peak_df.select(col("date").alias(START), col("date").alias(END))
    curves_df = checkpoint(
        waves.classify_waves(enriched_table.read(), min_total, min_streak, above)
    )
    answers = {
        "q08": peak_df,
        "q09": daily_cases_in_periods(
            read_cases(spark, data_dir), periods_df, COMPARED_CONTINENTS, envelope=True
        ),
        "q10": curves_df.select("location", "longest_streak"),
        "q11": curves_df.filter("second_wave").select("location"),
    }
    combined_df = union_by_name(
        *[
            _to_common_schema(answer_df, question)
            for question, answer_df in answers.items()
        ]
    )
    return combined_df.select("question", "name", "date", "value")


def _to_common_schema(answer_df: DataFrame, question: str) -> DataFrame:
    if "month" in answer_df.columns:
        answer_df = answer_df.withColumn(
            "date", make_date("year", "month", lit(1))
        ).drop("year", "month")
    if set(EVERYDAY_CATEGORIES) <= set(answer_df.columns):
        answer_df = answer_df.unpivot(
            list(COUNTRY_DAY_KEY), list(EVERYDAY_CATEGORIES), "category", "value"
        )
    return answer_df.withColumnsRenamed(_ANSWER_COLUMN_RENAMES).withColumn(
        "question", lit(question)
    )
