"""Write streams to tables with exactly-once semantics."""

import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from curvewatch.operators.ranking import latest_per_key
from curvewatch.session import temporary_settings
from curvewatch.sources.readers import SchemaError
from curvewatch.sources.stored import MergeOnReadTable, TransactionalTable
from curvewatch.streaming.inputs import SCHEMA_ERROR_PREFIX

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# A streaming query copies the session config at startup, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingResult:
    """A materialized result and the stream that maintains it.

    ``write`` stores one micro-batch of ``changes`` under the given batch ID, and must write to ``table`` last.
    The batch ID is used to detect batches that Spark replays after a restart. The checkpoint is stored
    inside the table directory because neither is valid without the other.
    """

    changes: DataFrame
    output_mode: str
    table: TransactionalTable
    write: Callable[[DataFrame, int | None], None]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query: indefinitely with a trigger interval such as ``5 minutes``, else until caught up."""
        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(self._write_once)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        spark = self.changes.sparkSession
        with _STREAM_START_LOCK, temporary_settings(
            spark, _get_stream_settings(spark, self.table.path)
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the stored result."""
        query = self.start()
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if error_match := re.search(
                f"{SCHEMA_ERROR_PREFIX}(.*?)(?: SQLSTATE|$)", str(error), re.MULTILINE
            ):
                raise SchemaError(error_match[1]) from error
            raise
        finally:
            query.stop()
        if not self.table.exists():
            self.write(
                self.changes.sparkSession.createDataFrame([], self.changes.schema), None
            )
        return self.read()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # An already committed batch must still be evaluated so that the streaming state advances.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, batch_id)


def _get_stream_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the query settings, which are fixed at first start. The session's state store config takes precedence."""
    defaults = dict(_LOCAL_DISK_SETTINGS) if path.startswith("file:") else {}
    settings = {
        key: value
        for key, value in (defaults | _ROCKSDB_SETTINGS).items()
        if not spark.conf.get(key, None)
    }
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition keeps state stores open, so in local mode more partitions than cores only add overhead.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def upsert_stream(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingResult:
    """Upsert a streaming aggregation into a table, keeping the latest row per key.

    ``prepare`` transforms each micro-batch of updated groups before it is written, and ``present``
    transforms the stored rows on read.
    """
    table = MergeOnReadTable(
        updates.sparkSession, path, lambda df: latest_per_key(df, keys, ["batch_id"])
    )

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        table.apply(
            prepare(batch_df).withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
        )

    return StreamingResult(
        updates,
        "update",
        table,
        write_batch,
        lambda: present(table.read().drop("batch_id")),
    )


def accumulate_stream_sums(
    new_rows: DataFrame,
    path: str,
    keys: Sequence[str],
    compute_deltas: Callable[[DataFrame], DataFrame],
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingResult:
    """Maintain sums per key over ``deduplicate_stream`` output. ``compute_deltas`` maps a batch to keys and increments."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    table = MergeOnReadTable(new_rows.sparkSession, path, sum_by_key)

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        table.apply(sum_by_key(compute_deltas(batch_df)), batch_id)

    return StreamingResult(
        new_rows, "update", table, write_batch, lambda: present(table.read())
    )
