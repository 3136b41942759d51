"""Streaming aggregations and joins over mobility reports, tolerant of late and duplicate records."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    to_json,
    when,
)

from curvewatch.operators.partitioning import encode_strings
from curvewatch.operators.reshape import union_by_name
from curvewatch.plans.cases.locations import D_DAY_CASES
from curvewatch.sources.mobility import (
    AREA_KEY,
    COUNTRY_DAY_KEY,
    EVERYDAY_CATEGORIES,
    SUB_REGIONS,
    area_columns,
    is_national,
    has_valid_percent,
    raw_value,
    typed_values,
)
from curvewatch.sources.schemas import CASE_REPORTS, CATEGORIES, MOBILITY_REPORTS
from curvewatch.sources.stored import MergeOnReadTable
from curvewatch.sources.workspace import checkpoint, resolve_output_path
from curvewatch.streaming.history import DatePartitionedHistory
from curvewatch.streaming.inputs import DEFAULT_BATCHES, stream_dataset
from curvewatch.streaming.live import StreamingResult, accumulate_stream_sums


def _parse_mobility_reports(reports: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Select country, date and typed values. ``as_stored`` serializes the raw non-key columns for deduplication."""
    raw_payload = to_json(
        array(
            *[
                name
                for name in MOBILITY_REPORTS.schema.names
                if name not in COUNTRY_DAY_KEY
            ]
        )
    )
    return reports.select(
        *COUNTRY_DAY_KEY, *typed_values(categories), raw_payload.alias("as_stored")
    )


def maintain_sliding_means(
    reports: DataFrame, path: str, category: str = "workplaces", days: int = 7
) -> StreamingResult:
    """Maintain a category's mean per country over sliding windows of ``days`` days from a raw mobility stream.

    Each batch is pre-aggregated by day before being exploded into windows, so no row is processed ``days`` times.
    The window counts and totals are then added to the stored ones. Batches are deduplicated in bulk against
    a history table, because streaming state would cost a lookup and a write per row.
    """

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy(*COUNTRY_DAY_KEY).agg(
            count("*").alias("n_values"), F.sum(category).alias("total")
        )
        exploded_df = daily_df.withColumn(
            "back", explode(sequence(lit(0), lit(days - 1)))
        )
        return exploded_df.withColumn("window_start", date_sub("date", "back")).drop(
            "date", "back"
        )

    def compute_means(windows: DataFrame) -> DataFrame:
        return windows.withColumn(category, col("total") / col("n_values")).drop(
            "total"
        )

    empty_string_markers = [when(col(name) == "", "") for name in SUB_REGIONS]
    raw_payload = encode_strings(
        *empty_string_markers, *map(raw_value, CATEGORIES)
    ).alias("as_stored")
    valid_df = reports.filter(has_valid_percent(category))
    parsed_df = valid_df.select(
        *area_columns(), "date", *typed_values([category]), raw_payload
    )
    sums = accumulate_stream_sums(
        parsed_df,
        path,
        ["country_region", "window_start"],
        compute_deltas,
        compute_means,
    )
    history = DatePartitionedHistory(reports.sparkSession, f"{path}/seen")
    if sums.table.exists() and not history.table.exists():
        raise ValueError(
            f"{path} holds means but no history to know copies by. Start in a new folder"
        )
    return replace(
        sums,
        write=lambda df, batch_id: sums.write(
            history.add_unseen(df, AREA_KEY, batch_id), batch_id
        ),
    )


def live_mobility_above_threshold(
    mobility: DataFrame, case_reports: DataFrame, path: str, above: int = D_DAY_CASES
) -> StreamingResult:
    """Join national mobility rows to same-day reports with more than ``above`` cases, regardless of arrival order.

    No streaming state is used. Each batch is matched to the stored rows for its dates with regular joins, so
    Spark can split skewed partitions. Matches are written before the batch is added to the history, so a batch
    replayed after a failure between the two writes still treats its rows as new.
    """
    spark = mobility.sparkSession
    join_keys = list(COUNTRY_DAY_KEY)
    history = DatePartitionedHistory(spark, f"{path}/seen")
    matches = MergeOnReadTable(spark, f"{path}/matches")

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        df = checkpoint(batch_df.distinct()).withColumn("is_new", lit(True))
        if history.table.exists():
            history_df = history.matching(df.select(*join_keys).distinct()).withColumn(
                "is_new", lit(False)
            )
            merged_df = (
                union_by_name(df, history_df)
                .groupBy(*batch_df.columns)
                .agg(bool_and("is_new").alias("is_new"))
            )
            df = checkpoint(merged_df)
        totals_df = df.filter(isnull("as_stored")).select(
            *join_keys, "total_cases", col("is_new").alias("new_total")
        )
        readings_df = df.filter(isnotnull("as_stored")).select(
            *join_keys, *EVERYDAY_CATEGORIES, "is_new"
        )
        matches.apply(
            totals_df.join(readings_df, join_keys)
            .filter("new_total OR is_new")
            .drop("new_total", "is_new"),
            batch_id,
        )
        history.add(df.filter("is_new").drop("is_new"), batch_id)

    above_threshold_df = case_reports.filter(
        col("total_cases") > above
    ).withColumnRenamed("location", "country_region")
    national_df = _parse_mobility_reports(
        mobility.filter(is_national()), EVERYDAY_CATEGORIES
    )
    combined_df = union_by_name(
        above_threshold_df.select(*join_keys, "total_cases"), national_df
    )
    return StreamingResult(
        combined_df, "append", history.table, write_batch, matches.read
    )


def stream_sliding_mobility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    category: str = "workplaces",
    days: int = 7,
) -> DataFrame:
    """Incrementally update the stored sliding-window means per country from the available mobility rows."""
    path = resolve_output_path(spark, output_dir, "live_sliding_mobility")
    reports = stream_dataset(spark, data_dir, MOBILITY_REPORTS, path, batches)
    return maintain_sliding_means(reports, path, category, days).catch_up()


def stream_mobility_above_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    above: int = D_DAY_CASES,
) -> DataFrame:
    """Incrementally join the available national mobility rows and case reports for dates above a case threshold."""
    path = resolve_output_path(spark, output_dir, "live_mobility_above_threshold")
    mobility = stream_dataset(spark, data_dir, MOBILITY_REPORTS, path, batches)
    case_reports = stream_dataset(spark, data_dir, CASE_REPORTS, path, batches)
    return live_mobility_above_threshold(mobility, case_reports, path, above).catch_up()
