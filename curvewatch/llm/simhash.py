"""Find and remove near duplicates: texts whose SimHash fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before the search, then partitioned into shards by a vantage-point tree.
Each fingerprint is indexed in its home shard and sent as a query to other shards whose boundary lies within
the radius. Each shard answers queries from a local tree. The search finds every pair within the radius.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from curvewatch.llm.batches import map_texts
from curvewatch.llm.columns import unique_column_name
from curvewatch.llm.components import reduce_to_star_edges, connected_components
from curvewatch.llm.lookups import skew_aware_lookup
from curvewatch.llm.vantage_tree import HammingIndex, VantageTree, compute_tree_depth
from curvewatch.operators.membership import KeySet
from curvewatch.sources.workspace import checkpoint

HASH_SEED = 42
SHARD_SIZE = 8_192
# Fingerprints sampled per shard to build the partitioning tree. This only affects shard balance.
SAMPLE_PER_SHARD = 64
# Caps the sample at 32 MB and the tree at 1 MB. Beyond 2**16 shards, the shard size grows instead.
MAX_TREE_DEPTH = 16

_SHINGLE_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 19


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            ">u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)

    return map_texts(compute_fingerprint, text_col, LongType())


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within a Hamming distance of ``max_distance`` are grouped transitively. Texts without words
    are matched like any others. Rows with null ids are included; a component with only such rows has a null id.
    """
    fingerprinted = checkpoint(
        docs.select(
            col(id_col).alias("doc_id"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    return _with_min_group_key(
        fingerprinted, "doc_id", max_distance, shard_size
    ).withColumnRenamed("first", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group found by ``group_near_duplicates``.

    Null ids sort last, and content hashes break ties between equal ids. Duplicates are identified without
    carrying the text column and then removed with a ``KeySet`` anti-join, which avoids shuffling the other rows.
    """
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "copy")
    row_key = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("hash"),
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    fingerprinted = checkpoint(
        keyed_docs.select(
            key_col, simhash(text_col, shingle_words).alias("fingerprint")
        )
    )
    grouped = _with_min_group_key(fingerprinted, key_col, max_distance, shard_size)
    key_counts = grouped.groupBy(
        key_col, (col(key_col) == col("first")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(key_counts.filter(~col("stays") | (col("count") > 1)))
    unique_docs = (
        KeySet(duplicate_keys.select(key_col)).anti_join(keyed_docs).drop(key_col)
    )
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    other_columns = struct("*").dropFields(f"`{text_col}`").cast("string")
    ranked = (
        KeySet(tied_keys.select(key_col))
        .semi_join(keyed_docs)
        .withColumn(rank_col, xxhash64(other_columns))
    )
    ranked = ranked.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause skew.
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(key_col, rank_col))


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
    spanning: bool = False,
) -> DataFrame:
    """Return each pair (``one``, ``other``) within ``max_distance`` once. ``fingerprint`` values must be distinct.

    With ``spanning``, each task reduces its pairs to a smaller edge set with the same connected components.
    """
    if max_distance < 0 or shard_size < 1:
        raise ValueError(
            "max_distance must not be negative, and shard_size must be positive"
        )
    points = fingerprints.select("fingerprint")
    n_points = points.count()
    depth = min(compute_tree_depth(n_points, shard_size), MAX_TREE_DEPTH)
    is_sampled = (
        pmod(xxhash64("fingerprint"), lit(max(n_points, 1))) < SAMPLE_PER_SHARD << depth
    )
    tree = VantageTree(
        _to_uint64(points.filter(is_sampled).toArrow()["fingerprint"]), depth
    )
    routed = points.mapInArrow(
        partial(_route_to_shards, tree, max_distance),
        "shard long, visits boolean, fingerprint long",
    )
    # Rows are small but expensive to process, so Spark must not coalesce the partitions by size.
    n_partitions = min(
        tree.n_leaves, int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = routed.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", "visits"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = _search_shards(batches, max_distance)
        for edges in _compact_edges(edge_batches) if spanning else edge_batches:
            yield pa.record_batch(list(edges.astype(np.int64)), names=["one", "other"])

    return sharded.mapInArrow(search_partition, "one long, other long")


def _with_min_group_key(
    df: DataFrame, key_col: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key_col`` and ``fingerprint``, with the minimum key in its group as ``first``.

    Most groups are singletons, so only fingerprints with exact or near duplicates are labelled.
    """
    distinct = checkpoint(
        df.groupBy("fingerprint").agg(
            F.min(key_col).alias("first"), count("*").alias("n_rows")
        )
    )
    star_edges = connected_components(
        find_near_pairs(distinct, max_distance, shard_size, spanning=True)
    )
    members = star_edges.union(
        star_edges.select("root").distinct().select("root", "root")
    ).toDF("fingerprint", "root")
    min_keys = (
        members.join(distinct, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    near_duplicates = skew_aware_lookup(members, min_keys, "root").drop("root")
    exact_duplicates = distinct.filter(col("n_rows") > 1).drop("n_rows")
    labels = (
        near_duplicates.unionByName(exact_duplicates)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return skew_aware_lookup(df, labels, "fingerprint").select(
        key_col, "fingerprint", coalesce("first", key_col).alias("first")
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.uint64)


def _route_to_shards(
    tree: VantageTree, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its home shard and to the other shards it must query.

    Two nearby points can reach each other's shards, so one direction suffices. Parity picks it to balance the load.
    """
    for batch in batches:
        points = _to_uint64(batch["fingerprint"])
        home_shards = tree.home(points)
        for query_idx, shard in tree.reach(points, radius):
            home_shard = home_shards[query_idx]
            routed = pa.record_batch(
                {
                    "shard": shard,
                    "visits": shard != home_shard,
                    "fingerprint": points[query_idx].astype(np.int64),
                }
            )
            yield routed.filter(
                (shard == home_shard)
                | ((shard > home_shard) == ((shard + home_shard) % 2 == 0))
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within ``radius`` in each shard.

    A shard's local points arrive first and are indexed. Queries from other shards are streamed to bound memory.
    """
    indexed_shard, index = None, None
    for (shard, is_remote), runs in groupby(
        _iter_shard_runs(batches), key=itemgetter(0)
    ):
        if not is_remote:
            local_points = np.concatenate([points for _, points in runs])
            indexed_shard, index = shard, HammingIndex(local_points)
            yield from (
                pairs[:, pairs[0] < pairs[1]]
                for pairs in index.within(local_points, radius)
            )
        elif shard == indexed_shard:
            for _, queries in runs:
                yield from index.within(queries, radius)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_remote = batch["visits"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(2 * shards + is_remote, prepend=-1))
        yield from zip(
            zip(shards[starts], is_remote[starts]),
            np.split(_to_uint64(batch["fingerprint"]), starts[1:]),
        )


def _compact_edges(edge_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _EDGE_BATCH_SIZE:
            yield reduce_to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield reduce_to_star_edges(np.hstack(buffer))
