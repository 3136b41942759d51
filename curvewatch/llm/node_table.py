"""Aggregate one shard of a prefix trie in flat arrays, within a single task.

A shard is a contiguous range of sorted paths. The paths through a node are also contiguous, so only nodes on
a shard's first and last path can appear in other shards. These boundary nodes are flagged in ``edges``, and
their partial aggregates are later merged with those of the adjacent shards.
"""

import numpy as np
import pyarrow as pa

from curvewatch.llm.perfect_hash import PerfectHash

ON_FIRST_PATH, ON_LAST_PATH = 1, 2

# A node is keyed by its depth band and the two halves of its digest. ``level`` is its depth within the band.
_KEY = ("band", "high", "low")
_PARENT_KEY = ("band", "parent_high", "parent_low")
_SUBTREE_SUMS = ("n_leaves", "saved_tokens")
DESCENDANT_AGGREGATES = ("n_children", *_SUBTREE_SUMS)
_MERGE_FUNCTIONS = {
    "conv_id": np.minimum,
    "n_tokens": np.minimum,
    "edges": np.bitwise_or,
    **dict.fromkeys(("n_convs", *DESCENDANT_AGGREGATES), np.add),
}
RECORD_COLUMNS = (*_KEY, "parent_high", "parent_low", "level", *_MERGE_FUNCTIONS)


def build_path_records(paths: pa.RecordBatch, is_first: bool) -> pa.Table:
    """Explode each path into one record per node, starting with its band root, which is its own parent."""
    lengths = paths["sizes"].value_lengths().to_numpy().astype(np.int64) + 1
    end_offsets = np.cumsum(lengths)
    path_indices = np.repeat(np.arange(len(paths)), lengths)
    start_offsets = (end_offsets - lengths)[path_indices]
    levels = np.arange(len(path_indices)) - start_offsets
    is_step = levels > 0

    def scatter_to_records(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        column = np.zeros(len(path_indices), np.int64)
        column[positions] = values
        return column

    columns = {
        name: paths[name].to_numpy()[path_indices] for name in ("band", "conv_id")
    }
    columns |= {
        name: scatter_to_records(paths[name].to_numpy(), end_offsets - 1)
        for name in DESCENDANT_AGGREGATES
    }
    for half, hashes in zip(
        ("high", "low"), paths["steps"].flatten().to_numpy().reshape(-1, 2).T
    ):
        step_hashes = scatter_to_records(hashes, is_step)
        cumulative_xor = np.bitwise_xor.accumulate(step_hashes)
        columns[half] = (
            cumulative_xor
            ^ cumulative_xor[start_offsets]
            ^ paths[f"top_{half}"].to_numpy()[path_indices]
        )
        columns[f"parent_{half}"] = columns[half] ^ step_hashes
    columns |= {
        "level": levels,
        "n_tokens": scatter_to_records(paths["sizes"].flatten().to_numpy(), is_step),
        "n_convs": np.ones_like(levels),
        "edges": ON_FIRST_PATH * is_first * (path_indices == 0)
        + ON_LAST_PATH * (path_indices == len(paths) - 1),
    }
    return pa.table(columns).select(RECORD_COLUMNS)


def mask_shard_edges(records: pa.Table, edge_mask: np.ndarray | int) -> pa.Table:
    """Convert boundary nodes to records of a merged shard, keeping only the ``edges`` flags set in ``edge_mask``."""
    records = records.select(RECORD_COLUMNS)
    return records.set_column(
        RECORD_COLUMNS.index("edges"),
        "edges",
        pa.array(records["edges"].to_numpy() & edge_mask),
    )


def count_nodes(records: pa.Table) -> pa.Table:
    """Aggregate records into one row per distinct node.

    Nodes with no ``edges`` flags are final; a boundary node holds partial sums over its final children.
    ``parent_conv_id`` is null if the parent is not final in this shard. Such a parent is later marked ``awaited``.
    """
    columns = {name: records[name].to_numpy() for name in RECORD_COLUMNS}
    keys = np.stack([columns[name] for name in _KEY], axis=1)
    hash_table = PerfectHash(keys)
    slots = hash_table.slots(keys)
    nodes = {
        name: _scatter(name, values, slots, len(hash_table))
        for name, values in columns.items()
    }
    parent_slots = hash_table.slots(
        np.stack([nodes[name] for name in _PARENT_KEY], axis=1)
    )

    is_final = nodes["edges"] == 0
    levels = nodes["level"]
    is_awaited = nodes["n_children"] > 0
    child_slots = np.flatnonzero(is_final & (levels > 0))
    np.add.at(nodes["n_children"], parent_slots[child_slots], 1)
    nodes["n_leaves"] += is_final & (nodes["n_children"] == 0)
    nodes["saved_tokens"] += is_final * (nodes["n_convs"] - 1) * nodes["n_tokens"]
    bottom_up_slots = child_slots[np.argsort(-levels[child_slots])]
    for level_slots in np.split(
        bottom_up_slots, np.flatnonzero(np.diff(levels[bottom_up_slots])) + 1
    ):
        for name in _SUBTREE_SUMS:
            np.add.at(nodes[name], parent_slots[level_slots], nodes[name][level_slots])

    # A deeper band's root is only a placeholder for a node in the previous band, which may have more conversations.
    is_parent_resolved = is_final[parent_slots] & (levels > (nodes["band"] > 0))
    parent_conv_id = pa.array(nodes["conv_id"][parent_slots], mask=~is_parent_resolved)
    return pa.table(nodes | {"parent_conv_id": parent_conv_id, "awaited": is_awaited})


def _scatter(
    name: str, values: np.ndarray, slots: np.ndarray, n_slots: int
) -> np.ndarray:
    column = np.zeros(n_slots, np.int64)
    merge_fn = _MERGE_FUNCTIONS.get(name)
    if merge_fn is not np.add:
        column[slots] = values
    if merge_fn:
        merge_fn.at(column, slots, values)
    elif (column[slots] != values).any():
        raise ValueError(
            "Two different prefixes have one digest; build the trie with another seed"
        )
    return column
