"""Date-partitioned history of a stream, so each micro-batch reads only the dates it needs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    xxhash64,
)

from curvewatch.functions.dates import build_date_filter_sql, month_start
from curvewatch.operators.membership import (
    BITS_PER_KEY,
    MAX_BROADCAST_BYTES,
    BloomFilter,
)
from curvewatch.operators.partitioning import colocate_by_keys
from curvewatch.sources.stored import MergeOnReadTable

# At twice its intended capacity, a Bloom filter still rejects about 96% of non-members.
_MAX_BLOOM_LOAD_FACTOR = 2


class DatePartitionedHistory:
    """A table of rows partitioned by month and sorted by ``date`` within each file.

    Reads skip other months through partition pruning and other dates through Parquet statistics. ``merge`` is
    the ``MergeOnReadTable`` merge function and must not combine rows with different dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = MergeOnReadTable(
            spark,
            path,
            lambda df: _sort_partitions_by_date(merge(df)),
            partition_by=["month"],
        )
        self._last_batch_rows = 0

    def add(self, df: DataFrame, batch_id: int | None) -> None:
        """Write one micro-batch to the history."""
        self.table.apply(
            _sort_partitions_by_date(df.withColumn("month", month_start(col("date")))),
            batch_id,
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys``, which must include a ``date`` column."""
        # Safe to collect: the result is bounded by the number of distinct dates.
        dates = keys.agg(collect_set(col("date").cast("string"))).first()[0]
        matched_df = self.table.read(
            lambda df: df.filter(_build_date_predicate(dates)).join(
                keys, keys.columns, "left_semi"
            )
        )
        return matched_df.drop("month")

    def add_unseen(
        self, df: DataFrame, entity_keys: Sequence[str], batch_id: int | None
    ) -> DataFrame:
        """Store and return the distinct rows not seen in earlier batches. A replayed batch returns the same rows."""
        batch_id_col = lit(batch_id).cast("bigint")
        if not self.table.holds(batch_id):
            self.add(
                self._unseen(df, entity_keys).withColumn("batch_id", batch_id_col),
                batch_id,
            )
        return self.table.read(
            lambda stored: stored.filter(col("batch_id").eqNullSafe(batch_id_col))
        ).select(*df.columns)

    def _unseen(self, df: DataFrame, entity_keys: Sequence[str]) -> DataFrame:
        """Deduplicate against the history on all columns. A Bloom filter of the batch avoids shuffling most history."""
        combined_df = df.withColumn("_is_new", lit(True))
        if self.table.exists():
            key_hash = xxhash64(*entity_keys, "date")
            # Micro-batches are similar in size, so reuse the previous row count to avoid an extra scan.
            bloom_filter, n_rows, dates = _build_bloom_filter_with_stats(
                df, key_hash, self._last_batch_rows or df.count()
            )
            history_df = self.table.read(
                lambda stored: stored.filter(
                    expr(_build_date_predicate(dates)) | isnull("month")
                )
            )
            candidates_df, _ = bloom_filter.split(history_df, key_hash)
            combined_df = combined_df.union(
                candidates_df.select(*df.columns, lit(False))
            )
        else:
            n_rows = df.count()
        self._last_batch_rows = n_rows
        grouped = colocate_by_keys(combined_df, entity_keys, n_rows).groupBy(
            *df.columns
        )
        return (
            grouped.agg(bool_and("_is_new").alias("_is_new"))
            .filter("_is_new")
            .drop("_is_new")
        )


def _build_bloom_filter_with_stats(
    df: DataFrame, key_hash: Column, n_expected: int
) -> tuple[BloomFilter, int, list[str]]:
    """Return a Bloom filter, the row count and the distinct dates, in one scan unless the filter needs resizing."""
    observation = Observation()
    metrics = count("*").alias("n_rows"), collect_set("date").cast(
        "array<string>"
    ).alias("days")
    bloom_filter = _build_bloom_filter(
        df.observe(observation, *metrics), key_hash, n_expected
    )
    # Spark prunes plan nodes that receive no rows, which also drops their observed metrics.
    has_metrics = observation._jo.getRow().size() > 0
    n_rows, dates = (
        observation.get.values() if has_metrics else df.agg(*metrics).first()
    )
    if n_rows > _MAX_BLOOM_LOAD_FACTOR * n_expected:
        bloom_filter = _build_bloom_filter(df, key_hash, n_rows)
    return bloom_filter, n_rows, dates


def _build_bloom_filter(df: DataFrame, key_hash: Column, n_rows: int) -> BloomFilter:
    return BloomFilter(
        df, key_hash, n_rows, min(n_rows * BITS_PER_KEY // 8, MAX_BROADCAST_BYTES)
    )


def _build_date_predicate(dates: Sequence[str]) -> str:
    months = {date[:-2] + "01" for date in dates}
    return f"{build_date_filter_sql('month', months)} AND {build_date_filter_sql('date', dates)}"


def _sort_partitions_by_date(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions("month", "date")
