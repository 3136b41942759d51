"""Small-file I/O through the Hadoop FileSystem API, which works on any storage Spark can write to."""

import re
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory. The path must exist."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def first_file(self) -> "StoragePath | None":
        """Return this file, or an arbitrary data file under this directory, without a full listing."""
        return next(
            (StoragePath(self._spark, path) for path in self._data_files()), None
        )

    def count_files(self, at_most: int) -> int:
        """Count the data files under this directory. Listing stops at ``at_most``."""
        return sum(1 for _ in islice(self._data_files(), at_most))

    def _data_files(self) -> Iterator[str]:
        root = self.absolute()
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            if not re.search("/[._]", path.removeprefix(root)):
                yield path

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_bytes(self, last: int | None = None) -> bytes:
        """Read a small file in full, or only the ``last`` bytes of a file of any size."""
        stream = self._fs.open(self._path)
        try:
            if last is not None:
                stream.seek(max(0, self._fs.getFileStatus(self._path).getLen() - last))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        parent_dir, name = self._text.rsplit("/", 1)
        temp_file = StoragePath(self._spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by another job")
