"""Cluster near-duplicate texts by shingle similarity, using an inverted-index join on MinHash coordinates.

1. Rows with identical shingle sets are linked up front and deduplicated to one representative.
2. Each representative is indexed by the (coordinate, value) pairs of its signature, and posting list lengths
   are computed. Texts that share too few lists with others, usually the majority, are pruned.
3. Each remaining text sorts its lists from shortest to longest for prefix filtering. Two texts with enough
   matches share a list in their prefixes, so the long lists of common phrases generate no candidates.
4. Candidates are packed into blocks of bounded size. Each block counts collisions in an inverted index and
   verifies matches on the full shingle sets. A text also probes any other block containing a candidate match.

Texts that are already connected are never compared. Large clusters of near-duplicates are therefore connected
first through overlapping blocks, at linear cost, leaving only cross-component pairs for step 4.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType

from curvewatch.llm.batches import map_texts
from curvewatch.llm.columns import null_to_empty
from curvewatch.llm.components import connected_components
from curvewatch.llm.lookups import skew_aware_lookup
from curvewatch.llm.minhash_blocks import link_blocks
from curvewatch.llm.resemblance import MinHashSimilarity
from curvewatch.operators.membership import KeySet
from curvewatch.operators.ordering import add_exclusive_prefix_sums
from curvewatch.operators.skew import find_hot_keys, salted_join
from curvewatch.sources.schemas import schema_of
from curvewatch.sources.workspace import checkpoint, checkpoint_with_metric

# Approximate size in bytes of the texts and signatures indexed in one block. Does not affect results.
BLOCK_BYTES = 2 << 20

_OVERLAP = 1 / 8
_PROBES_PER_TASK = 10_000


def group_similar_texts(
    docs: DataFrame,
    resemblance: MinHashSimilarity = MinHashSimilarity(),
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if that is its own ID.
    Clustering is transitive, and each edge is verified on the full shingle sets. Null texts and texts without words
    match nothing. Duplicate rows are preserved. Rows with a null ID are clustered too, but are marked ``kept`` only
    if all IDs in their component are null. Empty input returns no rows, and other columns are ignored.
    The input is scanned more than once, so the texts must not change between scans.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    text_bytes = null_to_empty(text_col).cast("binary")
    texts = docs.select(
        col(doc_id_col), unhex(sha2(text_bytes, 256)), null_to_empty(text_col)
    ).toDF("doc_id", "text_key", "text")
    signature_schema = schema_of(
        n_shingles=LongType(), set_key=BinaryType(), signature=BinaryType()
    )
    signatures = texts.withColumn(
        "marks", map_texts(resemblance.sign, "text", signature_schema)
    ).select(
        monotonically_increasing_id().alias("node"),
        (octet_length("text").cast("long") + 8 * resemblance.n_coordinates).alias(
            "n_bytes"
        ),
        *("doc_id", "text_key", "marks.*"),
    )
    signatures = checkpoint(signatures)
    non_empty = signatures.filter(col("n_shingles") > 0)
    duplicates = _with_min_member(
        non_empty.select("node", "set_key"), "set_key", "node"
    ).filter(col("node") != col("first"))
    duplicates = checkpoint(duplicates.drop("set_key"))
    shared_keys = _find_shared_keys(
        KeySet(duplicates.select("node")).anti_join(non_empty), resemblance.min_matches
    )
    probes = checkpoint(
        shared_keys.join(non_empty.select("node", "n_bytes", "text_key"), "node")
    )
    edges = _BlockJoin(
        probes, texts.drop("doc_id"), resemblance, block_bytes
    ).spanning_links()
    rows = signatures.select("node", "doc_id", "n_shingles").join(
        duplicates, "node", "left"
    )
    rows = rows.withColumn("node", coalesce("first", "node")).join(
        connected_components(edges), "node", "left"
    )
    clustered = checkpoint(
        rows.select("doc_id", "n_shingles", coalesce("root", "node").alias("root"))
    )
    component_id = coalesce("first", "doc_id")
    return _with_min_member(clustered, "root", "doc_id").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _with_min_member(rows: DataFrame, key: str, member_col: str) -> DataFrame:
    """Add the minimum ``member_col`` value per key as ``first``, which is null for keys with a single row."""
    groups = rows.groupBy(key).agg(
        F.min(member_col).alias("first"), F.count("*").alias("n_rows")
    )
    groups, max_rows_per_key = checkpoint_with_metric(
        groups.filter(col("n_rows") > 1), F.max("n_rows")
    )
    return skew_aware_lookup(rows, groups.drop("n_rows"), key, max_rows_per_key or 1)


def _find_shared_keys(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return the shared ``keys``, rarest first, of each node that shares at least ``min_matches`` with others.

    Counts are pre-aggregated onto the first posting of each key in a batch, and the other postings look up the
    total afterwards. This avoids shuffling a long posting list to a single task.
    """
    postings = signatures.select("node", "signature").mapInArrow(
        _build_postings, "key long, node long, n_in_batch int"
    )
    n_in_batch = col("n_in_batch")
    length = col("length")
    counted = postings.withColumn("aside", when(n_in_batch == 0, col("node")))
    counted = counted.withColumn(
        "length", F.sum(n_in_batch).over(Window.partitionBy("key", "aside"))
    ).drop("aside")
    counted, max_length = checkpoint_with_metric(
        counted.filter(length != 1), F.max(length)
    )
    first_postings = counted.filter(n_in_batch > 0)
    lengths = checkpoint(
        first_postings.filter(n_in_batch > 1).select("key", length).distinct()
    )
    other_postings = skew_aware_lookup(
        counted.filter(n_in_batch == 0).drop("length"), lengths, "key", max_length or 1
    )
    keys = sort_array(collect_list(struct(length, "key")))["key"]
    return (
        first_postings.unionByName(other_postings)
        .groupBy("node")
        .agg(keys.alias("keys"))
        .filter(size("keys") >= min_matches)
    )


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<i8")
        order = np.argsort(keys)
        starts = np.flatnonzero(
            np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
        )
        n_in_batch = np.zeros(len(keys), np.int32)
        n_in_batch[np.minimum.reduceat(order, starts)] = np.diff(
            starts, append=len(keys)
        )
        nodes = np.repeat(batch["node"].to_numpy(), len(keys) // len(batch))
        yield pa.record_batch({"key": keys, "node": nodes, "n_in_batch": n_in_batch})


class _BlockJoin:
    """Blocked similarity join of nodes that share a prefix key and are not yet known to be connected.

    A posting list's ``leader`` is the component with the most bytes in it; ``stray_bytes`` is the size of the rest.
    """

    def __init__(
        self,
        probes: DataFrame,
        texts: DataFrame,
        resemblance: MinHashSimilarity,
        block_bytes: int,
    ):
        self._probes = probes
        self._resemblance = resemblance
        self._block_bytes = block_bytes
        candidate_texts = (
            KeySet(probes.select("text_key"))
            .semi_join(texts)
            .dropDuplicates(["text_key"])
        )
        contents = probes.join(candidate_texts.hint("merge"), "text_key").select(
            "node", "keys", col("text").cast("binary")
        )
        self._contents = checkpoint(contents)

    def spanning_links(self) -> DataFrame:
        """Return verified edges that produce the same connected components as the full set of matching pairs."""
        star_edges = self._probes.select("node", col("node").alias("root")).limit(0)
        prev_n_non_leaders = math.inf
        is_oversized = col("stray_bytes") > self._block_bytes
        for iteration in count():
            postings, n_non_leaders = checkpoint_with_metric(
                self._mixed_lists(star_edges),
                count_if(is_oversized & _is_outside_leader_group()),
            )
            if not 0 < 2 * n_non_leaders <= prev_n_non_leaders:
                return star_edges.union(self._search(self._all_meetings(postings)))
            edges = self._search(
                self._overlapping_blocks(postings.filter(is_oversized), iteration)
            )
            star_edges = connected_components(star_edges.union(edges))
            prev_n_non_leaders = n_non_leaders

    def _mixed_lists(self, star_edges: DataFrame) -> DataFrame:
        """Return the prefix postings of lists that span multiple components. A list's ``pivot`` is its minimum root."""
        prefix = F.slice("keys", 1, size("keys") - self._resemblance.min_matches + 1)
        nodes = self._probes.select("node", "n_bytes", prefix.alias("prefix")).join(
            star_edges, "node", "left"
        )
        root = coalesce("root", "node").alias("root")
        postings = nodes.select("node", "n_bytes", root, explode("prefix").alias("key"))
        component_stats = postings.groupBy("key", "root").agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("length")
        )
        list_stats = component_stats.groupBy("key").agg(
            max_by("root", "n_bytes").alias("leader"),
            (F.sum("n_bytes") - F.max("n_bytes")).alias("stray_bytes"),
            F.min("root").alias("pivot"),
            F.sum("length").alias("length"),
        )
        list_stats, max_length = checkpoint_with_metric(list_stats, F.max("length"))
        mixed_lists = list_stats.filter(col("stray_bytes") > 0).drop("length")
        return skew_aware_lookup(postings, mixed_lists, "key", max_length or 1).filter(
            isnotnull("leader")
        )

    def _pack(self, postings: DataFrame, secondary_sort_key: Column) -> DataFrame:
        """Assign each node the ``block`` that indexes it, co-locating nodes with the same minimum pivot."""
        nodes = postings.groupBy("node", "root", "n_bytes").agg(
            F.min("pivot").alias("home")
        )
        with_offsets = add_exclusive_prefix_sums(
            nodes, ["home", secondary_sort_key, "node"], {"offset": col("n_bytes")}
        )
        return checkpoint(
            with_offsets.withColumn("block", expr(f"offset div {self._block_bytes}"))
        )

    def _overlapping_blocks(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Split oversized lists randomly into blocks. Each block's first nodes probe the previous block to chain them."""
        assignments = self._pack(postings, xxhash64("node", lit(iteration)))
        in_overlap = col("offset") % self._block_bytes < greatest(
            "n_bytes", lit(_OVERLAP * self._block_bytes)
        )
        return _union_block_assignments(
            assignments,
            assignments.filter(in_overlap).withColumn("block", col("block") - 1),
        )

    def _all_meetings(self, postings: DataFrame) -> DataFrame:
        """Return block assignments that cover all remaining candidate pairs.

        Within a posting list, each non-leader node probes the blocks containing the leader component, as well as
        earlier blocks containing a non-leader node from another component.
        """
        assignments = self._pack(postings, col("root"))
        block_postings = checkpoint(
            postings.join(assignments.select("node", "block"), "node")
        )
        non_leaders = block_postings.filter(_is_outside_leader_group()).select(
            "key", "node", "root", col("block").alias("own_block")
        )
        target_blocks = block_postings.groupBy("key", "block").agg(
            bool_or(~_is_outside_leader_group()).alias("has_leader"),
            when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
        )
        candidates = salted_join(
            non_leaders,
            target_blocks,
            ["key"],
            find_hot_keys(non_leaders, ["key"], _PROBES_PER_TASK),
        )
        block = col("block")
        own_block = col("own_block")
        is_earlier_candidate = (block < own_block) & ~col("root").eqNullSafe(
            col("only_root")
        )
        return _union_block_assignments(
            assignments,
            candidates.filter(
                (block != own_block) & (col("has_leader") | is_earlier_candidate)
            ),
        )

    def _search(self, assignments: DataFrame) -> DataFrame:
        """Shuffle each node's keys and text to its assigned blocks, and find the edges within each block."""
        entries = assignments.join(self._contents.hint("merge"), "node")
        # Rows are small but expensive to process, so Spark must not coalesce the partitions by size.
        n_partitions = int(
            assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks = entries.repartition(n_partitions, "block").sortWithinPartitions(
            "block", "visits", "node"
        )
        return blocks.mapInArrow(
            partial(link_blocks, self._resemblance), "one long, other long"
        )


def _is_outside_leader_group() -> Column:
    return col("root") != col("leader")


def _union_block_assignments(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    columns = ("node", "root", "block")
    return build_side.select(*columns, lit(False).alias("visits")).union(
        probe_side.select(*columns, lit(True)).distinct()
    )
