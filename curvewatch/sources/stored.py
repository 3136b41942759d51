"""Transactional output tables that stay consistent when a job fails or is retried.

Spark's ``overwrite`` mode deletes a table before writing the new one, and ``append`` duplicates rows when
a job is retried. Here each write goes to its own directory and becomes visible only once a small manifest
references it::

    <table>/commit=000000001-5f3a9c1e/part-*.parquet
    <table>/_manifests/000000001.json

Readers use the latest manifest, so they always see the last committed snapshot. Files are never deleted.
A table supports one writer at a time: a write fails if it detects a conflicting concurrent commit.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructType

from curvewatch.sources.files import StoragePath
from curvewatch.sources.workspace import resolve_output_path

Label = str | int | None

_COMMIT = "commit"


def _folder_prefix(version: int) -> str:
    return f"{_COMMIT}={version:09d}"


@dataclass
class TableManifest:
    """Metadata for one version of a table.

    ``folders`` maps each active directory to a SQL predicate selecting the older rows it replaces, if any.
    ``labels`` lists the named batches committed so far. Numbered batches arrive in order, so ``last_number``
    is their high-water mark. ``origin`` is the fingerprint of the input that the table was last loaded from.
    """

    version: int = 0
    schema: dict | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)
    last_number: int = -1
    origin: str | None = None

    def holds(self, label: Label) -> bool:
        """Return whether this version includes the write with the given label."""
        return (
            label <= self.last_number
            if isinstance(label, int)
            else label in self.labels
        )


class TransactionalTable:
    """A directory of Parquet or JSON files with atomic writes.

    A write may have a ``label`` (a name or a streaming batch ID) that acts as an idempotency key. A second write
    with the same label is a no-op, so a restarted job or stream can safely retry its last step.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = StoragePath(spark, path).absolute()
        self._format = file_format
        self._partition_by = list(partition_by)
        self._manifests = StoragePath(spark, f"{self.path}/_manifests")
        self._version = 0

    def manifest(self) -> TableManifest:
        """Return the latest manifest, or an empty one with version 0 if nothing has been committed."""
        # Versions are contiguous, so exponential search finds the latest without listing the directory.
        step = 1
        while self._manifest_file(self._version + step).exists():
            step *= 2
        candidates = range(self._version + 1, self._version + step)
        self._version += bisect_left(
            candidates,
            True,
            key=lambda version: not self._manifest_file(version).exists(),
        )
        return (
            TableManifest(**json.loads(self._manifest_file(self._version).read_text()))
            if self._version
            else TableManifest()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.manifest().version > 0

    def holds(self, label: Label) -> bool:
        """Return whether the write with the given label has been committed."""
        return self.manifest().holds(label)

    def read(self) -> DataFrame:
        """Read the latest committed version using the schema in its manifest."""
        return self._scan(self.manifest())

    def replace(
        self, rows: DataFrame, label: Label = None, origin: str | None = None
    ) -> None:
        """Atomically overwrite the table with ``rows``."""
        current = self.manifest()
        if not current.holds(label):
            self._commit(
                replace(current, origin=origin),
                {self._write(rows): None},
                rows.schema,
                label,
            )

    def append(
        self,
        rows: DataFrame,
        label: Label = None,
        replacing: str | None = None,
        origin: str | None = None,
    ) -> None:
        """Append rows, matching columns by name. Existing rows that match the ``replacing`` predicate are replaced."""
        current = self.manifest()
        if current.holds(label):
            return
        if current.schema:
            rows = rows.to(StructType.fromJson(current.schema))
        folders = current.folders | {self._write(rows): replacing}
        self._commit(
            replace(current, origin=origin or current.origin),
            folders,
            rows.schema,
            label,
        )

    def compact(self) -> None:
        """Rewrite the table's current rows into a single commit directory."""
        current, rows = self.manifest(), self.read()
        self._commit(current, {self._write(rows): None}, rows.schema, None)

    def new_folder(self) -> str:
        """Generate a unique directory name for the next write."""
        return f"{_folder_prefix(self.manifest().version + 1)}-{uuid.uuid4().hex[:8]}"

    def publish(
        self, folder: str, schema: StructType, origin: str | None = None
    ) -> None:
        """Commit a fully written directory, replacing the table's contents."""
        self._commit(
            replace(self.manifest(), origin=origin), {folder: None}, schema, None
        )

    def live_folders(self) -> list[str]:
        """Return the directory paths referenced by the current version."""
        return [f"{self.path}/{folder}" for folder in self.manifest().folders]

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded versions and abandoned writes, which a retention policy can delete."""
        current = self.manifest()
        names = StoragePath(self.spark, self.path).names()
        candidates = [
            name
            for name in names
            if _folder_prefix(0) < name < _folder_prefix(current.version + 1)
        ]
        return [
            f"{self.path}/{name}" for name in candidates if name not in current.folders
        ]

    def _manifest_file(self, version: int) -> StoragePath:
        return self._manifests / f"{version:09d}.json"

    def _write(self, rows: DataFrame) -> str:
        folder = self.new_folder()
        rows.write.format(self._format).partitionBy(*self._partition_by).save(
            f"{self.path}/{folder}"
        )
        return folder

    def _commit(
        self,
        current: TableManifest,
        folders: dict[str, str | None],
        schema: StructType,
        label: Label,
    ) -> None:
        next_manifest = TableManifest(
            version=current.version + 1,
            schema=schema.toNullable().jsonValue(),
            folders=folders,
            labels=(
                [*current.labels, label] if isinstance(label, str) else current.labels
            ),
            last_number=label if isinstance(label, int) else current.last_number,
            origin=current.origin,
        )
        self._manifest_file(next_manifest.version).create_text(
            json.dumps(asdict(next_manifest))
        )

    def _scan(self, manifest: TableManifest) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"No complete table at {self.path}")
        schema = StructType.fromJson(manifest.schema).add(_COMMIT, StringType())
        paths = [f"{self.path}/{folder}" for folder in manifest.folders]
        rows = self.spark.read.load(
            paths, self._format, schema, basePath=self.path, mode="FAILFAST"
        )
        for folder, predicate in manifest.folders.items():
            if predicate:
                is_older = col(_COMMIT) < folder.removeprefix(f"{_COMMIT}=")
                rows = rows.filter(~is_older | ~expr(predicate).eqNullSafe(True))
        return rows.drop(_COMMIT)


class MergeOnReadTable(TransactionalTable):
    """A table updated by appending changes, so write cost scales with batch size rather than table size.

    ``merge`` combines stored rows and changes into the current rows, for example by keeping the latest row
    per key. It must accept its own output from any subset of the rows. Reads use it to apply pending changes.
    When more than ``max_pending`` batches are pending, they are compacted into one. The full table is
    rewritten only if they have also reached a quarter of the size of the base data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_pending: int = 8,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by=partition_by)
        self._merge = merge
        self._max_pending = max_pending

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows with all committed batches merged. ``key_filter`` is applied before the merge."""
        rows = super().read()
        return self._merge(key_filter(rows) if key_filter else rows)

    def apply(
        self, changes: DataFrame, label: Label = None, origin: str | None = None
    ) -> None:
        """Atomically apply a batch of changes, then compact if needed."""
        self.append(changes, label, origin=origin)
        current = self.manifest()
        base, *pending = current.folders
        if len(pending) <= self._max_pending:
            return
        base_size, *pending_sizes = (
            StoragePath(self.spark, path).size() for path in self.live_folders()
        )
        if 4 * sum(pending_sizes) >= base_size:
            self.compact()
        else:
            merged = self._merge(
                self._scan(
                    TableManifest(schema=current.schema, folders=dict.fromkeys(pending))
                )
            )
            self._commit(
                current, dict.fromkeys([base, self._write(merged)]), merged.schema, None
            )


def store(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table ``name`` under ``output_dir`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    table = TransactionalTable(
        spark, resolve_output_path(spark, output_dir, name), file_format, partition_by
    )
    table.replace(rows)
    return table.read().select(*rows.columns)
