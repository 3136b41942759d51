"""Match each block's indexed (build-side) texts against each other and its probe-side texts within a task."""

from collections.abc import Iterator
from itertools import batched, count, groupby, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curvewatch.llm.components import reduce_to_star_edges
from curvewatch.llm.inverted_lists import InvertedIndex
from curvewatch.llm.resemblance import MinHashSimilarity

_EDGE_BATCH_SIZE = 1 << 18


class BlockEntry(NamedTuple):
    """A text in a block, with its known component ``root`` and signature ``keys``. ``visits`` marks the probe side."""

    block: int
    visits: bool
    node: int
    root: int
    text: bytes
    keys: np.ndarray


class Block:
    """An index of one block's build-side texts that tracks their connected components.

    Shingles are encoded as integer IDs, so exact intersection sizes can be computed with a boolean mask.
    """

    def __init__(self, entries: list[BlockEntry], resemblance: MinHashSimilarity):
        self._residents = entries
        self._resemblance = resemblance
        self._lists = InvertedIndex([entry.keys for entry in entries])
        self._groups = np.array([entry.root for entry in entries])
        self._member_of = {entry.root: index for index, entry in enumerate(entries)}
        self._numbers, id_counter = {}, count(1)
        shingle_sets = (resemblance.shingles(entry.text) for entry in entries)
        self._sets = [
            np.fromiter(map(self._numbers.setdefault, shingles, id_counter), np.intp)
            for shingles in shingle_sets
        ]
        self._marks = np.zeros(next(id_counter), bool)

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield edges that connect all similar build-side texts."""
        for index, entry in enumerate(self._residents):
            yield from self._links(entry, self._sets[index], n_searched=index)

    def visitor_links(self, probe: BlockEntry) -> Iterator[tuple[int, int]]:
        """Yield one edge to each other component that has a build-side text similar to ``probe``."""
        shingle_ids = map(
            self._numbers.get, self._resemblance.shingles(probe.text), repeat(0)
        )
        return self._links(
            probe, np.fromiter(shingle_ids, np.intp), n_searched=len(self._residents)
        )

    def _links(
        self, probe: BlockEntry, shingle_ids: np.ndarray, n_searched: int
    ) -> Iterator[tuple[int, int]]:
        components = self._groups
        mask = self._marks
        resemblance = self._resemblance
        probe_component = (
            components[self._member_of[probe.root]]
            if probe.root in self._member_of
            else probe.root
        )

        def is_candidate(indices: np.ndarray) -> np.ndarray:
            return (indices < n_searched) & (components[indices] != probe_component)

        mask[shingle_ids] = True
        for index in self._lists.matches(
            probe.keys, resemblance.min_matches, is_candidate
        ):
            other_ids = self._sets[index]
            if components[index] != probe_component and resemblance.holds(
                int(np.count_nonzero(mask[other_ids])), len(shingle_ids), len(other_ids)
            ):
                components[components == components[index]] = probe_component
                yield probe.root, self._residents[index].root
        mask[shingle_ids] = False


def link_blocks(
    resemblance: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of edges between component roots.

    Each block's build side must come first and is indexed. Its probe side is streamed, so it can be any size.
    """

    def iter_entries() -> Iterator[BlockEntry]:
        for batch in batches:
            keys = np.split(
                batch["keys"].flatten().to_numpy(),
                np.cumsum(batch["keys"].value_lengths())[:-1],
            )
            yield from map(
                BlockEntry,
                *[batch[name].to_pylist() for name in BlockEntry._fields[:-1]],
                keys
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        indexed_block_id, block = None, None
        for (block_id, is_probe), entries in groupby(
            iter_entries(), attrgetter("block", "visits")
        ):
            if not is_probe:
                indexed_block_id, block = block_id, Block(list(entries), resemblance)
                yield from block.inner_links()
            elif block_id == indexed_block_id:
                yield from (
                    edge for probe in entries for edge in block.visitor_links(probe)
                )

    for edges in batched(iter_edges(), _EDGE_BATCH_SIZE):
        yield pa.record_batch(
            list(reduce_to_star_edges(np.array(edges, np.int64).T)),
            names=["one", "other"],
        )
