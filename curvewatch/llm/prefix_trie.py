"""Build a prefix trie of conversation turns and count the tokens saved by training on shared prefixes once.

Texts are hashed map-side and never shuffled. A prefix's digest is the XOR of its turn hashes, each of which
includes the turn's depth. Conversations are sorted by those hashes and split into equal-sized shards, so
frequent first turns or duplicate conversations do not cause skew. Each shard aggregates its nodes with
``node_table``. Very long conversations are split into depth bands, so no row or task holds one in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from curvewatch.llm.batches import split_batch_by_size
from curvewatch.llm.columns import null_to_empty
from curvewatch.llm.lookups import skew_aware_lookup
from curvewatch.llm.node_table import (
    DESCENDANT_AGGREGATES,
    ON_FIRST_PATH,
    ON_LAST_PATH,
    RECORD_COLUMNS,
    count_nodes,
    build_path_records,
    mask_shard_edges,
)
from curvewatch.operators.ordering import add_row_number_per_key
from curvewatch.operators.skew import find_hot_keys
from curvewatch.sources.workspace import checkpoint

_DIGEST_COLUMNS = ("high", "low")
_NODE_COUNTS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*RECORD_COLUMNS, "parent_conv_id"))
    + ", awaited boolean, span long"
)


@dataclass(frozen=True)
class TrieLayout:
    """Partitioning settings that bound per-task memory without affecting the result.

    A row holds at most ``band_turns`` turns, and a shard about ``shard_turns``. Boundary nodes (those on a
    partition's first and last path) are merged across ``fan_in`` adjacent partitions at a time.
    """

    band_turns: int = 1_024
    shard_turns: int = 131_072
    fan_in: int = 128

    def __post_init__(self):
        if min(self.band_turns, self.shard_turns, self.fan_in - 1) < 1:
            raise ValueError(
                "a band and a shard need at least one turn, and fan_in must be at least 2"
            )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie where ``nodes`` has one row per distinct prefix and ``endings`` maps each ``conv_id`` to its last ``node``.

    Columns of ``nodes``:

    - ``node``, ``parent``: digests of the prefix and its parent (null for the root).
    - ``depth``: number of turns in the prefix.
    - ``n_tokens``: size of the prefix's last turn.
    - ``n_convs``: number of conversations that share the prefix.
    - ``conv_id``, ``parent_conv_id``: minimum conversation id of the node and of its parent.
    - ``n_children``: number of direct children.
    - ``n_leaves``: number of leaves in the subtree, which includes the node itself.
    - ``saved_tokens``: tokens saved in that subtree by processing each node once instead of once per conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: Column | None = None,
    seed: int = 0,
    layout: TrieLayout = TrieLayout(),
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with one row per turn. ``conversations`` may list ids with no turns.

    Turns are compared by role and full text, treating null as empty. They are ordered by ``turn``, nulls first,
    with ties broken by hash. Duplicate rows count as repeated turns, rows with a null id are dropped, and other
    columns are ignored. With no conversations there are no nodes, not even a root. ``tokens`` is the size of a
    turn and defaults to its text length in UTF-8 bytes; each node uses the minimum across its conversations.
    """
    turn_size = (
        octet_length(null_to_empty(text))
        if tokens is None
        else coalesce(tokens, lit(0))
    )
    content_hash = unhex(
        sha2(concat(sha2(null_to_empty(role), 256), null_to_empty(text)), 256)
    )
    hashed_turns = turns.select(
        col(conv_id).cast("long"), turn, content_hash, turn_size.cast("long")
    )
    hashed_turns = checkpoint(
        hashed_turns.toDF("conv_id", "turn", "content", "size").filter(
            isnotnull("conv_id")
        )
    )
    hot_keys = find_hot_keys(hashed_turns, ["conv_id"], layout.shard_turns)
    numbered_turns = add_row_number_per_key(
        hashed_turns, ["conv_id"], ["turn", "content", "size"], "depth", {}, hot_keys
    )

    hashes = [
        xxhash64(lit(f"{seed} {half}"), "depth", "content").alias(half)
        for half in _DIGEST_COLUMNS
    ]
    band = floor((col("depth") - 1) / layout.band_turns)
    steps = numbered_turns.select(
        "conv_id", band.alias("band"), struct("depth", *hashes, "size").alias("step")
    )
    if conversations is not None:
        conversation_ids = conversations.select(
            col(conv_id).cast("long").alias("conv_id"), lit(0).alias("band")
        )
        steps = steps.unionByName(
            conversation_ids.filter(isnotnull("conv_id")), allowMissingColumns=True
        )

    paths = checkpoint(_build_paths(steps))
    nodes = _finalize_nodes(
        _count_bands(_with_descendant_sums(paths, layout), layout), layout
    )
    return PrefixTrie(
        nodes,
        paths.filter(~col("goes_on")).select("conv_id", _digest("end_").alias("node")),
    )


def _build_paths(steps: DataFrame) -> DataFrame:
    """Return one row per conversation and band, with its steps and the digests of its start and end nodes."""
    sorted_steps = sort_array(collect_list("step"))
    paths = steps.groupBy("conv_id", "band").agg(
        flatten(
            transform(
                sorted_steps,
                lambda step: array(*[step[half] for half in _DIGEST_COLUMNS]),
            )
        ).alias("steps"),
        sorted_steps["size"].alias("sizes"),
        *[
            coalesce(bit_xor(f"step.{half}"), lit(0)).alias(half)
            for half in _DIGEST_COLUMNS
        ],
    )
    band_window = Window.partitionBy("conv_id").orderBy("band")
    end_digests = {
        f"end_{half}": bit_xor(half).over(band_window) for half in _DIGEST_COLUMNS
    }
    start_digests = {
        f"top_{half}": col(f"end_{half}").bitwiseXOR(col(half))
        for half in _DIGEST_COLUMNS
    }
    has_next_band = lead("band").over(band_window).isNotNull()
    return (
        paths.withColumns(end_digests | {"goes_on": has_next_band})
        .withColumns(start_digests)
        .drop(*_DIGEST_COLUMNS)
    )


def _with_descendant_sums(paths: DataFrame, layout: TrieLayout) -> DataFrame:
    """Add the aggregates that deeper bands contribute to the last node of each path.

    Each subtree in a deeper band is aggregated separately and attributed to its minimum ``conv_id``, whose
    earlier paths pass through all of the subtree's ancestors. This takes two passes for any number of bands.
    """
    zero = lit(0).cast("long")
    initial_paths = paths.withColumns(
        dict.fromkeys(DESCENDANT_AGGREGATES, zero)
        | {"n_children": col("goes_on").cast("long")}
    )
    deeper_paths = initial_paths.filter(col("band") > 0)
    if deeper_paths.isEmpty():
        return initial_paths
    band_roots = _count_bands(deeper_paths, layout).filter(col("level") == 0)
    subtree_totals = band_roots.select(
        "conv_id", (col("band") - 1).alias("band"), *DESCENDANT_AGGREGATES
    )
    reverse_band_window = Window.partitionBy("conv_id").orderBy(desc("band"))
    running_sums = {
        name: F.sum(name).over(reverse_band_window)
        for name in ("n_leaves", "saved_tokens")
    }
    return (
        paths.join(subtree_totals, ["conv_id", "band"], "left")
        .fillna(0, list(DESCENDANT_AGGREGATES))
        .withColumns(running_sums)
    )


def _count_bands(paths: DataFrame, layout: TrieLayout) -> DataFrame:
    """Run ``count_nodes`` as a tree aggregation and return the final nodes.

    A ``span`` starts as a single partition, and each later pass merges ``fan_in`` adjacent spans.
    """
    sorted_paths = paths.orderBy("band", "top_high", "top_low", "steps", "conv_id")
    passes = [
        checkpoint(
            sorted_paths.mapInArrow(
                partial(_count_partition, layout.shard_turns), _NODE_COUNTS_SCHEMA
            )
        )
    ]
    max_span = passes[0].agg(F.max("span")).first()[0] or 0
    while len(passes) == 1 or max_span:
        max_span //= layout.fan_in

        def merge_spans(records: pa.Table) -> pa.Table:
            spans = records["span"].to_numpy()
            edge_mask = ON_FIRST_PATH * (spans == spans.min()) + ON_LAST_PATH * (
                spans == spans.max()
            )
            return _with_span(
                count_nodes(mask_shard_edges(records, edge_mask if max_span else 0)),
                spans[0] // layout.fan_in,
            )

        boundary_groups = (
            passes[-1]
            .filter(col("edges") > 0)
            .groupBy(floor(col("span") / layout.fan_in))
        )
        passes.append(
            checkpoint(boundary_groups.applyInArrow(merge_spans, _NODE_COUNTS_SCHEMA))
        )
    return reduce(DataFrame.union, passes).filter(col("edges") == 0)


def _count_partition(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span = TaskContext.get().partitionId()
    boundary_nodes = None
    for batch in batches:
        for shard in split_batch_by_size(
            batch, batch["sizes"].value_lengths().to_numpy() + 1, shard_turns
        ):
            records = [build_path_records(shard, is_first=boundary_nodes is None)]
            if boundary_nodes is not None:
                records.append(mask_shard_edges(boundary_nodes, ON_FIRST_PATH))
            nodes = _with_span(count_nodes(pa.concat_tables(records)), span)
            boundary_nodes = nodes.filter(pc.not_equal(nodes["edges"], 0))
            yield from nodes.filter(pc.equal(nodes["edges"], 0)).to_batches()
    if boundary_nodes is not None:
        yield from boundary_nodes.to_batches()


def _with_span(nodes: pa.Table, span: int) -> pa.Table:
    return nodes.append_column("span", pa.array(np.full(len(nodes), span, np.int64)))


def _finalize_nodes(node_counts: DataFrame, layout: TrieLayout) -> DataFrame:
    """Assign node ids and look up ``parent_conv_id`` for nodes whose parent was finalized separately."""
    depth = col("band") * layout.band_turns + col("level")
    nodes = node_counts.filter((col("level") > 0) | (depth == 0)).select(
        _digest().alias("node"),
        when(depth > 0, _digest("parent_")).alias("parent"),
        "conv_id",
        depth.alias("depth"),
        *("parent_conv_id", "n_tokens", "n_convs", *DESCENDANT_AGGREGATES, "awaited"),
    )
    parent_lookup = (
        nodes.filter("awaited")
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    resolved_nodes = skew_aware_lookup(
        nodes.filter(isnull("parent_conv_id")).drop("parent_conv_id"),
        parent_lookup,
        "parent",
    )
    return (
        nodes.filter(isnotnull("parent_conv_id"))
        .unionByName(resolved_nodes)
        .drop("awaited")
    )


def _digest(prefix: str = "") -> Column:
    return concat(*[lpad(F.hex(prefix + half), 16, "0") for half in _DIGEST_COLUMNS])
