"""Streaming queries over case revisions, tolerant of out-of-order and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    when,
)

from curvewatch.functions.dates import time_slot, utc_day, utc_hour
from curvewatch.operators.intervals import merge_intervals_within_gap
from curvewatch.operators.reshape import union_by_name
from curvewatch.sources.cases import CASE_KEY, clean_columns, has_continent
from curvewatch.sources.revisions import PRECEDENCE_COLUMNS, winning_revisions
from curvewatch.sources.schemas import CASE_REVISIONS
from curvewatch.sources.stored import MergeOnReadTable, TransactionalTable
from curvewatch.sources.workspace import checkpoint, resolve_output_path
from curvewatch.streaming.history import DatePartitionedHistory
from curvewatch.streaming.inputs import (
    DEFAULT_BATCHES,
    deduplicate_stream,
    stream_dataset,
)
from curvewatch.streaming.live import StreamingResult

_SUM_COLUMNS = ("n_locations", "n_known", "new_cases")


def live_revised_daily_cases(revisions: DataFrame, path: str) -> StreamingResult:
    """Maintain daily case sums per continent, using the highest-precedence revision of each report.

    For each report that a batch revises, the previous revision is subtracted from the stored sums and the current
    one is added. The sums are written before the batch is added to the history, so a batch replayed after a
    failure between the two writes is not double-counted.
    """
    spark = revisions.sparkSession
    history = DatePartitionedHistory(spark, f"{path}/winners", winning_revisions)
    sums_table = TransactionalTable(spark, f"{path}/sums")

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df = checkpoint(winning_revisions(batch_df))
        deltas_df = _compute_daily_deltas(batch_df, 1)
        if history.table.exists():
            previous_df = history.matching(batch_df.select(*CASE_KEY))
            current_df = winning_revisions(previous_df.unionByName(batch_df))
            deltas_df = union_by_name(
                sums_table.read(),
                _compute_daily_deltas(previous_df, -1),
                _compute_daily_deltas(current_df, 1),
            )
        totals_df = deltas_df.groupBy("continent", "date").agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
        sums_table.replace(totals_df.filter(col("n_locations") > 0), batch_id)
        history.add(batch_df, batch_id)

    def read_result() -> DataFrame:
        return (
            sums_table.read()
            .withColumn("new_cases", when(col("n_known") > 0, col("new_cases")))
            .drop("n_known")
        )

    cleaned_df = revisions.select(
        clean_columns(
            *CASE_KEY, *PRECEDENCE_COLUMNS, "continent", "new_cases", "withdrawn"
        )
    )
    return StreamingResult(
        cleaned_df, "append", history.table, write_batch, read_result
    )


def _compute_daily_deltas(revisions: DataFrame, sign: int) -> DataFrame:
    """Return each winning revision's contribution to the daily sums, negated when ``sign`` is -1."""
    active_df = revisions.filter(~col("withdrawn") & has_continent())
    deltas = (
        lit(1),
        col("new_cases").isNotNull().cast("int"),
        coalesce("new_cases", lit(0)),
    )
    return active_df.select(
        "continent",
        "date",
        *[(sign * delta).alias(name) for name, delta in zip(_SUM_COLUMNS, deltas)],
    )


def route_revisions_by_lateness(
    revisions: DataFrame, path: str, late_after_days: int = 7
) -> StreamingResult:
    """Append deduplicated revisions to ``route=timely`` or ``route=late``, and count both per hour of issue.

    Both partitions are written atomically, so a failure cannot leave a batch in only one of them.
    """
    is_late = datediff(utc_day(col("issued_at")), "date") > late_after_days
    routed_df = deduplicate_stream(revisions).withColumn(
        "route", when(is_late, "late").otherwise("timely")
    )
    table = MergeOnReadTable(revisions.sparkSession, path, partition_by=["route"])

    def read_result() -> DataFrame:
        counts = [
            count_if(col("route") == route).alias(f"n_{route}")
            for route in ("timely", "late")
        ]
        return (
            table.read()
            .groupBy(utc_hour(col("issued_at")).alias("hour_start"))
            .agg(*counts)
        )

    return StreamingResult(routed_df, "update", table, table.apply, read_result)


def live_revision_sessions(
    revisions: DataFrame, path: str, gap_minutes: int = 30
) -> StreamingResult:
    """Sessionize each location's revisions, allowing at most ``gap_minutes`` between consecutive revisions.

    ``session_window`` would either need a watermark or rewrite every session in every batch. Instead, each batch is
    aggregated into one partial session per location and ``gap_minutes`` time bucket, as a bucket cannot span sessions.
    The table merges these with the stored sessions, so a late revision can bridge two adjacent sessions.
    """
    aggregations = [
        F.sum("n_revisions").alias("n_revisions"),
        F.sum("n_withdrawn").alias("n_withdrawn"),
        F.min("earliest_date").alias("earliest_date"),
    ]
    gap = make_dt_interval(mins=lit(gap_minutes))
    table = MergeOnReadTable(
        revisions.sparkSession,
        path,
        lambda df: merge_intervals_within_gap(
            df, ["location"], aggregations, gap, "first_issued", "last_issued"
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        partial_sessions = batch_df.groupBy(
            "location", time_slot(col("issued_at"), gap_minutes * 60).alias("slot")
        ).agg(
            F.min("issued_at").alias("first_issued"),
            F.max("issued_at").alias("last_issued"),
            count("*").alias("n_revisions"),
            count_if("withdrawn").alias("n_withdrawn"),
            F.min("date").alias("earliest_date"),
        )
        table.apply(partial_sessions.drop("slot"), batch_id)

    new_revisions = deduplicate_stream(
        revisions.select(*CASE_KEY, *PRECEDENCE_COLUMNS, "withdrawn")
    )
    return StreamingResult(new_revisions, "update", table, write_batch, table.read)


def stream_revised_daily_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the stored daily sums per continent as revisions replace or withdraw earlier values."""
    path = resolve_output_path(spark, output_dir, "live_revised_daily_cases")
    return live_revised_daily_cases(
        stream_dataset(spark, data_dir, CASE_REVISIONS, path, batches), path
    ).catch_up()


def stream_late_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    late_after_days: int = 7,
) -> DataFrame:
    """Route the available revisions to timely and late partitions, and count both per UTC hour of issue."""
    path = resolve_output_path(spark, output_dir, "live_routed_revisions")
    revisions = stream_dataset(spark, data_dir, CASE_REVISIONS, path, batches)
    return route_revisions_by_lateness(revisions, path, late_after_days).catch_up()


def stream_revision_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Incrementally update the stored revision sessions to detect bulk restatements as they happen."""
    path = resolve_output_path(spark, output_dir, "live_revision_sessions")
    revisions = stream_dataset(spark, data_dir, CASE_REVISIONS, path, batches)
    return live_revision_sessions(revisions, path, gap_minutes).catch_up()
