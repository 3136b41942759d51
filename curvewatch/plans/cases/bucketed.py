"""Bucket cases by location at write time, so downstream jobs do not have to repeat the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from curvewatch.plans.cases.waves import (
    FOLLOW_UP_DAYS,
    OUTBREAK_CASES,
    QUIET_DAYS,
    REBOUND_CASES,
    WaveRule,
)
from curvewatch.sources.bucketed import BucketedTable, choose_bucket_count
from curvewatch.sources.cases import (
    CASE_COLUMNS,
    LOCATION_KEY,
    clean_columns,
    read_cases,
)
from curvewatch.sources.readers import dataset_fingerprint
from curvewatch.sources.schemas import CASE_REPORTS
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import resolve_output_path


def get_bucketed_case_table(
    spark: SparkSession, output_dir: str | None
) -> BucketedTable:
    """Return a handle to the ``bucketed_cases`` table in ``output_dir``. The table may not exist yet."""
    return BucketedTable(
        TransactionalTable(
            spark, resolve_output_path(spark, output_dir, "bucketed_cases")
        )
    )


def write_bucketed_cases(
    table: BucketedTable,
    reports_df: DataFrame,
    fingerprint: str,
    n_buckets: int | None = None,
) -> None:
    """Write typed reports bucketed by location and sorted by date, unless the source ``fingerprint`` is unchanged.

    By default, the bucket count is derived from the row count. Passing ``n_buckets`` always rewrites the table.
    """
    if n_buckets is None and table.stored.manifest().origin == fingerprint:
        return
    n_buckets = n_buckets or choose_bucket_count(
        reports_df.count(), reports_df.sparkSession.sparkContext.defaultParallelism
    )
    table.replace(
        reports_df.distinct().select(clean_columns(*CASE_COLUMNS)),
        LOCATION_KEY,
        ["date"],
        n_buckets,
        fingerprint,
    )


def load_bucketed_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
    view: str | None = None,
) -> DataFrame:
    """Load the typed cases into a catalog table bucketed by location and sorted by date.

    Per-location windows and aggregations then need no shuffle, and a single-location lookup reads one bucket.
    The table is rewritten only if the reports changed or ``n_buckets`` is set. ``view`` names it for use in SQL.
    """
    table = get_bucketed_case_table(spark, output_dir)
    fingerprint = dataset_fingerprint(spark, data_dir, CASE_REPORTS)
    write_bucketed_cases(table, read_cases(spark, data_dir), fingerprint, n_buckets)
    if view:
        table.expose(view)
    return table.read()


def waves_from_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_total: int = OUTBREAK_CASES,
    min_streak: int = QUIET_DAYS,
    days: int = FOLLOW_UP_DAYS,
    above: int = REBOUND_CASES,
) -> DataFrame:
    """Return each location with a quiet period, flagging whether it ``flattened`` its curve or had a ``second_wave``.

    Both flags are computed in one pass over the bucketed table, which is refreshed first if stale. Rerunning
    with different thresholds on the same ``output_dir`` therefore needs one scan and no shuffle.
    """
    rule = WaveRule(min_total, min_streak, days, above)
    runs_df = rule.quiet_runs(load_bucketed_cases(spark, data_dir, output_dir))
    return runs_df.groupBy(*LOCATION_KEY).agg(
        F.max("length").alias("longest_streak"),
        (F.max("length") > min_streak).alias("flattened"),
        bool_or(rule.has_rebounded()).alias("second_wave"),
    )
