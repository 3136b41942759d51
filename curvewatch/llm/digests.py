"""Streaming checksums for arbitrarily large groups of ids."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_GROUP_BATCH_SIZE = 10_000


def digest_sorted_ids(
    df: DataFrame, key_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Compute, for each string key, the SHA-256 of its ids as an ascending, comma-separated decimal list.

    Rows with a null key or id are skipped. Large groups are sorted and serialized into chunks in parallel.
    SHA-256 must be computed sequentially, so each group's chunks then stream through a single task, which never
    holds them all in memory.
    """
    keyed_ids = (
        df.select(col(key_col).cast("string"), col(id_col).cast("long"))
        .toDF("key", "id")
        .dropna()
    )
    chunks = keyed_ids.orderBy("key", "id").mapInArrow(
        _serialize_id_chunks, "key string, first long, piece string"
    )
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "first")
    return sorted_chunks.mapInArrow(_hash_id_chunks, "key string, digest string").toDF(
        key_col, output_col
    )


def _serialize_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pc.run_end_encode(batch["key"])
        offsets = np.concatenate([[0], runs.run_ends])
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["id"].cast(pa.string())), ","
        )
        yield pa.record_batch(
            {
                "key": runs.values,
                "first": batch["id"].take(offsets[:-1]),
                "piece": chunks,
            }
        )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict[str, str]]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["piece"].to_pylist())
        )
        for key, group in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, chunk in group:
                digest.update(f",{chunk}".encode())
            yield {"key": key, "digest": digest.hexdigest()}

    yield from map(
        pa.RecordBatch.from_pylist, batched(iter_digests(), _GROUP_BATCH_SIZE)
    )
