"""Common lookups and aggregations on case revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, month, struct, year

from curvewatch.functions.dates import utc_day
from curvewatch.operators.ranking import top_k
from curvewatch.sources.cases import CASE_COLUMNS, CASE_KEY, case_days, read_cases
from curvewatch.sources.revisions import (
    PRECEDENCE_COLUMNS,
    distinct_revisions,
    read_revisions,
)


def typed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed revisions with all missing values normalized to null."""
    return distinct_revisions(
        read_revisions(spark, data_dir), "issued_at", *CASE_COLUMNS, "withdrawn"
    )


def latest_revisions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most recently issued revisions, newest first."""
    revisions_df = distinct_revisions(
        read_revisions(spark, data_dir), "issued_at", *CASE_KEY, "withdrawn"
    )
    return revisions_df.orderBy(*[desc(name) for name in PRECEDENCE_COLUMNS]).limit(k)


def most_revised_locations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` locations with the most revisions, breaking ties by name in ascending order."""
    revisions_df = distinct_revisions(read_revisions(spark, data_dir), "location")
    counts_df = revisions_df.groupBy("location").agg(count("*").alias("n_revisions"))
    return top_k(counts_df, [desc("n_revisions"), "location"], k)


def revisions_per_issue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections and withdrawals per UTC issue date, sorted by date with corrections first."""
    revisions_df = distinct_revisions(
        read_revisions(spark, data_dir), "issued_at", "withdrawn"
    )
    key = struct(utc_day(col("issued_at")).alias("issued_on"), "withdrawn").alias("key")
    return (
        revisions_df.groupBy(key)
        .agg(count("*").alias("n_revisions"))
        .orderBy("key")
        .select("key.*", "n_revisions")
    )


def revisions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions by the month of the report date, to show how far back figures still change."""
    month_cols = [year("date").alias("year"), month("date").alias("month")]
    revisions_df = distinct_revisions(read_revisions(spark, data_dir), "date")
    return revisions_df.groupBy(month_cols).agg(count("*").alias("n_revisions"))


def changed_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions whose new case count differs from the original report."""
    corrections_df = read_revisions(spark, data_dir).filter(~col("withdrawn"))
    revised_df = distinct_revisions(
        corrections_df, *CASE_KEY, "new_cases"
    ).withColumnRenamed("new_cases", "revised")
    reported_df = case_days(read_cases(spark, data_dir), "new_cases").withColumnRenamed(
        "new_cases", "reported"
    )
    return revised_df.join(reported_df, list(CASE_KEY)).filter(
        col("revised") != col("reported")
    )


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum absolute difference between changed and original counts per location."""
    abs_diff = F.abs(col("revised") - col("reported"))
    changes_df = changed_case_counts(spark, data_dir)
    agg_exprs = [
        avg(abs_diff).alias("mean_change"),
        F.max(abs_diff).alias("largest_change"),
    ]
    return changes_df.groupBy("location").agg(*agg_exprs)


def all_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the new case counts from reports and revisions. A count repeated by a revision appears twice."""
    corrections_df = read_revisions(spark, data_dir).filter(~col("withdrawn"))
    revised_df = distinct_revisions(corrections_df, *CASE_KEY, "new_cases").drop(
        "revision_id"
    )
    return case_days(read_cases(spark, data_dir), "new_cases").union(revised_df)
