"""Tables bucketed by entity and sorted, so that per-entity time series jobs avoid a shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curvewatch.sources.files import StoragePath
from curvewatch.sources.stored import TransactionalTable

ROWS_PER_BUCKET = 8_000_000
# The largest power of two within Spark's default bucket limit. At this cap, buckets may exceed ROWS_PER_BUCKET.
MAX_BUCKETS = 1 << 16

_LAYOUT_FILE = "_buckets.json"


def choose_bucket_count(n_rows: int, n_cores: int) -> int:
    """Return a power of two, capped at ``MAX_BUCKETS``, that gives each core a bucket within ``ROWS_PER_BUCKET``."""
    return min(
        1 << (max(-(-n_rows // ROWS_PER_BUCKET), n_cores) - 1).bit_length(), MAX_BUCKETS
    )


class BucketedTable:
    """A ``TransactionalTable`` wrapper that writes each version as one sorted file per bucket.

    Spark only uses bucketing for tables registered in its catalog. The bucket spec is therefore stored with the
    data files, and each reading session registers an external table from it. No persistent metastore is required.
    """

    def __init__(self, table: TransactionalTable):
        self.stored, self._spark = table, table.spark

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_buckets: int,
        origin: str | None = None,
    ) -> None:
        """Atomically overwrite the table with ``rows``. Each key goes to a single task, so deduplicate first."""
        version_dir = self.stored.new_folder()
        table_name = _catalog_name(version_dir)
        location = f"{self.stored.path}/{version_dir}"
        # Partitions and buckets use the same hash, so each task writes exactly one file.
        writer = (
            rows.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys, *order)
        )
        writer.saveAsTable(table_name, "parquet", path=location)
        layout = {"keys": list(keys), "order": [*keys, *order], "n_buckets": n_buckets}
        StoragePath(self._spark, f"{location}/{_LAYOUT_FILE}").create_text(
            json.dumps(layout)
        )
        self.stored.publish(version_dir, rows.schema, origin)

    def read(self) -> DataFrame:
        """Read the latest committed version through the catalog, so that Spark can use its bucketing."""
        return self._spark.table(self._declare())

    def expose(self, view: str) -> None:
        """Create or replace a view that gives the latest committed version a stable SQL name, preserving bucketing."""
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifiers(view.split('.'), '.')} AS TABLE {self._declare()}"
        )

    def _declare(self) -> str:
        manifest = self.stored.manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"No complete table at {self.stored.path}")
        [version_dir] = manifest.folders
        table_name = _catalog_name(version_dir)
        location = f"{self.stored.path}/{version_dir}"
        layout = json.loads(
            StoragePath(self._spark, f"{location}/{_LAYOUT_FILE}").read_text()
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({StructType.fromJson(manifest.schema).toDDL()}) USING parquet "
            f"CLUSTERED BY ({_quote_identifiers(layout['keys'])}) SORTED BY ({_quote_identifiers(layout['order'])}) "
            f"INTO {layout['n_buckets']:d} BUCKETS LOCATION :location",
            {"location": location},
        )
        return table_name


def _catalog_name(version_dir: str) -> str:
    return "buckets_" + version_dir.partition("=")[2].replace("-", "_")


def _quote_identifiers(names: Sequence[str], separator: str = ", ") -> str:
    return separator.join("`" + name.replace("`", "``") + "`" for name in names)
