"""Incrementally update the stored case and mobility tables with corrections and new releases."""

import datetime
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, timestamp_seconds

from curvewatch.functions.dates import (
    SECONDS_PER_DAY,
    day,
    build_date_filter_sql,
    time_slot,
)
from curvewatch.functions.digests import compute_rows_digest
from curvewatch.operators.membership import KeySet
from curvewatch.operators.partitioning import distinct_by, estimate_shuffle_partitions
from curvewatch.operators.ranking import latest_per_key
from curvewatch.sources.cases import CASE_COLUMNS, CASE_KEY, LOCATION_KEY, clean_columns
from curvewatch.sources.mobility import (
    AREA_KEY,
    AREA_DAY_KEY,
    mobility_rows,
    typed_mobility,
)
from curvewatch.sources.readers import (
    dataset_fingerprint,
    locate_dataset,
    read_added_rows,
    read_dataset,
)
from curvewatch.sources.releases import (
    RECORD_SCHEMA,
    parse_release_lines,
    read_release_lines,
)
from curvewatch.sources.revisions import (
    PRECEDENCE_COLUMNS,
    read_revisions,
    winning_revisions,
)
from curvewatch.sources.schemas import (
    CASE_REPORTS,
    MOBILITY_LINES,
    MOBILITY_REPORTS,
    Dataset,
)
from curvewatch.sources.stored import MergeOnReadTable, TransactionalTable
from curvewatch.sources.workspace import checkpoint, resolve_output_path

# Every merged release adds a filter to each read of the table, until the table is compacted.
_MAX_MERGED_RELEASES = 50


class RevisedCases:
    """Merge-on-read case table, updated by batches of revisions.

    Corrections are spread across all locations and dates, so rewriting the affected files would rewrite the
    whole table. Each batch therefore writes only its highest-precedence revisions. Withdrawals are kept as
    tombstones, so that a late-arriving older revision cannot restore a deleted row. Reapplying a revision with
    different values overwrites its previous version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(spark, path, self._merge)

    def load(self, reports: DataFrame, fingerprint: str | None = None) -> None:
        """Replace the base with the raw reports and record their fingerprint, preserving applied revisions."""
        df = self._unrevised(reports)
        if self.table.exists():
            df = df.unionByName(
                self.table.read(
                    lambda stored: stored.filter(col("revision_id").isNotNull())
                )
            )
        self.table.replace(df, origin=fingerprint)

    def extend(self, reports: DataFrame, fingerprint: str | None = None) -> None:
        """Append raw reports to the base, deduplicating against existing rows without rewriting them."""
        incoming = checkpoint(self._unrevised(reports))
        base_keys = self.table.read(
            lambda stored: stored.filter(col("revision_id").isNull())
        ).select(*CASE_KEY)
        duplicate_keys = KeySet(incoming.select(*CASE_KEY)).semi_join(base_keys)
        self.table.apply(
            incoming.join(duplicate_keys, list(CASE_KEY), "left_anti"),
            origin=fingerprint,
        )

    def apply(self, revisions: DataFrame, label: str | None = None) -> None:
        """Apply raw revisions as upserts and deletes. Batches are idempotent and can be applied in any order."""
        typed = winning_revisions(revisions).select(
            clean_columns(*CASE_COLUMNS, *PRECEDENCE_COLUMNS, "withdrawn")
        )
        self.table.apply(
            typed.withColumn("delivery", lit(self.table.manifest().version + 1)), label
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``revision_id``, which is null for rows that were never revised."""
        return (
            self.table.read()
            .filter(~col("withdrawn"))
            .select(*CASE_COLUMNS, "revision_id")
        )

    @staticmethod
    def _unrevised(reports: DataFrame) -> DataFrame:
        revision_defaults = {
            "issued_at": lit(None).cast("timestamp"),
            "revision_id": lit(None).cast("bigint"),
            "withdrawn": lit(False),
            "delivery": lit(0),
        }
        return (
            distinct_by(reports, LOCATION_KEY)
            .select(clean_columns(*CASE_COLUMNS))
            .withColumns(revision_defaults)
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        revised = df.filter(col("revision_id").isNotNull())
        base = df.filter(col("revision_id").isNull())
        unrevised = base.join(revised.select(*CASE_KEY), list(CASE_KEY), "left_anti")
        return latest_per_key(
            revised, CASE_KEY, [*PRECEDENCE_COLUMNS, "delivery"]
        ).unionByName(unrevised)


class ReleasedMobility:
    """Mobility table that keeps the rows from the latest release for each area and date.

    A release covers a few recent dates, so a merge rewrites only those dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = TransactionalTable(spark, path)

    def load(self, reports: DataFrame, fingerprint: str | None = None) -> None:
        """Load the raw report as the base (oldest) release and record its fingerprint, preserving merged releases."""
        df = _to_base_rows(reports)
        if self.table.exists():
            df = _filter_latest_release(
                df.unionByName(self.read().filter(col("release_date").isNotNull()))
            )
        # This sort enables data skipping via Parquet statistics: country queries skip regional rows, and merges skip
        # unaffected dates. Regional rows sort first, because files are larger when they start with null regions.
        self.table.replace(
            df.sortWithinPartitions(isnull("sub_region_1"), "date"), origin=fingerprint
        )

    def extend(self, reports: DataFrame, fingerprint: str | None = None) -> None:
        """Add raw rows to the base release, rewriting only the affected dates."""
        self._merge_records(_to_base_rows(reports), origin=fingerprint)

    def merge(
        self, lines: DataFrame, label: str | None = None, is_reissue: bool = False
    ) -> None:
        """Parse CSV lines and merge the valid records. Merges are idempotent and can be applied in any order.

        When a whole release is reissued, its new rows replace its previous rows for the same area and date.
        """
        if self.table.holds(label):
            return
        valid_records = parse_release_lines(lines).filter(col("status") == "ok")
        self._merge_records(
            valid_records.select(*RECORD_SCHEMA, "release_date"), label, is_reissue
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``release_date``, which is null for base rows."""
        return self.table.read()

    def _merge_records(
        self,
        records: DataFrame,
        label: str | None = None,
        is_reissue: bool = False,
        origin: str | None = None,
    ) -> None:
        records = checkpoint(records)
        affected_dates = records.agg(collect_set(col("date").cast("string"))).first()[0]
        if not affected_dates:
            return
        date_filter = build_date_filter_sql("date", affected_dates)
        existing = self.table.read().filter(date_filter)
        if is_reissue:
            existing = _null_safe_join(
                existing,
                records.select(*AREA_DAY_KEY, "release_date").distinct(),
                "left_anti",
            )
        self.table.append(
            _filter_latest_release(existing.unionByName(records)),
            label,
            date_filter,
            origin,
        )
        if len(self.table.live_folders()) > _MAX_MERGED_RELEASES:
            self.table.compact()


def _to_base_rows(reports: DataFrame) -> DataFrame:
    # Large reports are shuffled in encoded form, which colocates rows that become duplicates after casting.
    df = (
        mobility_rows(reports)
        if estimate_shuffle_partitions(reports)
        else typed_mobility(reports)
    )
    return df.distinct().withColumn("release_date", lit(None).cast("date"))


def _refresh_base(
    target: RevisedCases | ReleasedMobility, data_dir: str, dataset: Dataset
) -> None:
    """Refresh the base if the source changed: incrementally if files were only added, otherwise with a full reload."""
    spark = target.table.spark
    previous_fingerprint = target.table.manifest().origin
    fingerprint = dataset_fingerprint(spark, data_dir, dataset)
    if fingerprint == previous_fingerprint:
        return
    if (
        new_rows := read_added_rows(spark, data_dir, dataset, previous_fingerprint)
    ) is None:
        target.load(read_dataset(spark, data_dir, dataset), fingerprint)
    else:
        target.extend(new_rows, fingerprint)


def _filter_latest_release(df: DataFrame) -> DataFrame:
    is_latest = col("release_date").eqNullSafe(
        F.max("release_date").over(Window.partitionBy(*AREA_DAY_KEY))
    )
    return (
        distinct_by(df, AREA_KEY)
        .withColumn("is_newest", is_latest)
        .filter("is_newest")
        .drop("is_newest")
    )


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys.columns
    ]
    return df.alias("rows").join(keys.alias("keys"), join_conditions, how)


def _pending_batches(
    table: TransactionalTable,
    df: DataFrame,
    batch_key: Column,
    digest_columns: Sequence[str],
    source: str | None = None,
) -> Iterator[tuple[int | datetime.date, str, bool]]:
    """Yield ``(key, label, is_reissue)`` for each batch that is new or has changed since it was last applied.

    A batch is a reissue if the same ``source`` has supplied its key before. Each batch spans one or more days,
    so the number of rows collected to the driver is bounded by the date range.
    """
    labels = table.manifest().labels
    for key, digest in sorted(
        df.groupBy(batch_key).agg(compute_rows_digest(*digest_columns)).collect()
    ):
        applied_labels = [label for label in labels if label.startswith(f"{key}:")]
        if not applied_labels or not applied_labels[-1].endswith(f":{digest}"):
            is_reissue = source is not None and any(
                f":{source}:" in label for label in applied_labels
            )
            yield key, f"{key}:{len(applied_labels)}:{source}:{digest}", is_reissue


def upsert_case_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_days: int = 7,
) -> DataFrame:
    """Apply corrections, new daily reports and withdrawals to the ``current_cases`` table and return it.

    Revisions are batched by issue time into windows of ``batch_days`` days. Reruns on the same output skip
    batches that were already applied and load new report files incrementally. The base is fully reloaded only
    when a file is replaced or removed.
    """
    cases = RevisedCases(spark, resolve_output_path(spark, output_dir, "current_cases"))
    revisions = read_revisions(spark, data_dir)
    _refresh_base(cases, data_dir, CASE_REPORTS)
    issued_at = col("issued_at")
    batch_seconds = batch_days * SECONDS_PER_DAY
    for slot, label, _ in _pending_batches(
        cases.table, revisions, time_slot(issued_at, batch_seconds), revisions.columns
    ):
        batch_start, batch_end = (
            timestamp_seconds(lit(bound * batch_seconds)) for bound in (slot, slot + 1)
        )
        cases.apply(
            revisions.filter((issued_at >= batch_start) & (issued_at < batch_end)),
            label,
        )
    return cases.read()


def merge_mobility_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each CSV release in order into the ``current_mobility`` table and return it.

    Reruns on the same output skip releases that were already merged and load new report files incrementally.
    The base is fully reloaded only when a file is replaced or removed. A release modified in place overwrites
    its matching rows, while lines for the same release from a different source are appended.
    """
    mobility = ReleasedMobility(
        spark, resolve_output_path(spark, output_dir, "current_mobility")
    )
    lines = read_release_lines(spark, data_dir)
    _refresh_base(mobility, data_dir, MOBILITY_REPORTS)
    source, source_format = locate_dataset(spark, data_dir, MOBILITY_LINES)
    batch_key = col("release_date")
    source = None if source_format == "frame" else source
    for release_date, label, is_reissue in _pending_batches(
        mobility.table, lines, batch_key, ["body"], source
    ):
        mobility.merge(lines.filter(batch_key == day(release_date)), label, is_reissue)
    return mobility.read()
