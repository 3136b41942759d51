"""Revision history, point-in-time snapshots and revision delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    unix_date,
    unix_seconds,
)

from curvewatch.functions.dates import SECONDS_PER_DAY, timestamp_literal, utc_day
from curvewatch.operators.ordering import add_row_number_per_key
from curvewatch.operators.reshape import union_by_name
from curvewatch.operators.skew import find_hot_keys
from curvewatch.sources.cases import (
    CASE_KEY,
    case_days,
    clean_columns,
    has_continent,
    read_cases,
)
from curvewatch.sources.revisions import (
    PRECEDENCE_COLUMNS,
    distinct_revisions,
    read_revisions,
    winning_revisions,
)
from curvewatch.sources.stored import store


def case_revision_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revisions_per_task: int = 100_000,
) -> DataFrame:
    """Write every version of each revised report with its validity interval (SCD Type 2).

    Version 0 is the original report, if there is one. To handle skew, a report with more than
    ``revisions_per_task`` revisions has its versions numbered across multiple tasks.
    """
    count_cols = ("new_cases", "total_cases")
    raw_df = read_revisions(spark, data_dir)
    revisions_df = distinct_revisions(
        raw_df, *CASE_KEY, "issued_at", *count_cols, "withdrawn"
    )
    hot_keys = find_hot_keys(raw_df, CASE_KEY, revisions_per_task)
    numbered_df = add_row_number_per_key(
        revisions_df,
        CASE_KEY,
        PRECEDENCE_COLUMNS,
        "version",
        {"issued_at": "valid_to"},
        hot_keys,
    )
    first_revision_df = raw_df.groupBy(*CASE_KEY).agg(
        F.min("issued_at").alias("valid_to")
    )
    originals_df = case_days(read_cases(spark, data_dir), *count_cols).join(
        first_revision_df, list(CASE_KEY)
    )
    versions_df = union_by_name(
        numbered_df.withColumnRenamed("issued_at", "valid_from"),
        originals_df.withColumns({"version": lit(0), "withdrawn": lit(False)}),
    )
    history_df = versions_df.select(
        *CASE_KEY,
        "version",
        "revision_id",
        "valid_from",
        "valid_to",
        *count_cols,
        "withdrawn",
    )
    return store(history_df, output_dir, "case_revision_history")


def cases_as_known_at(
    spark: SparkSession, data_dir: str, instant: str = "2020-08-21T00:00:00Z"
) -> DataFrame:
    """Return the case counts as of an ISO timestamp, for reproducing or backtesting past results.

    A report takes effect at the start of its UTC date, and a revision at its issue time.
    """
    count_cols = ("new_cases", "total_cases")
    revisions_df = read_revisions(spark, data_dir).filter(
        col("issued_at") <= timestamp_literal(instant)
    )
    revised_keys_df = revisions_df.select(*CASE_KEY).distinct()
    cases_df = read_cases(spark, data_dir).filter(
        col("date") <= utc_day(timestamp_literal(instant))
    )
    unrevised_df = case_days(cases_df, *count_cols).join(
        revised_keys_df, list(CASE_KEY), "left_anti"
    )
    revised_df = (
        winning_revisions(revisions_df)
        .filter(~col("withdrawn"))
        .select(clean_columns(*CASE_KEY, *count_cols))
    )
    return union_by_name(unrevised_df, revised_df)


def approx_revision_delays(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate percentiles of the revision delay per continent, excluding withdrawals.

    The delay is the number of seconds from the start of the report's UTC date to the revision's issue time.
    Each percentile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    corrections_df = read_revisions(spark, data_dir).filter(
        ~col("withdrawn") & has_continent()
    )
    delay_seconds = (
        unix_seconds("issued_at") - unix_date("date").cast("bigint") * SECONDS_PER_DAY
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(delay_seconds, [*percentiles.values()], accuracy)
    return (
        distinct_revisions(corrections_df, "continent", "date", "issued_at")
        .groupBy("continent")
        .agg(
            count("*").alias("n_revisions"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )
