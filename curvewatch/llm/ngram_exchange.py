"""Aggregate n-gram counts across all text batches and return the corpus totals to each batch.

A sender range-partitions its sorted keys and sends one compressed request per range. Requests compress well
only when they contain many keys, so each sender is limited to ``MAX_FAN_OUT`` receivers. If the corpus needs
more, receivers aggregate their requests and forward them in finer ranges, as in a butterfly network, and
the totals return along the same route. Two hops support about 200 TB of text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import BinaryType, LongType

from curvewatch.llm.bits import compress_integers, mix_bits, decompress_integers
from curvewatch.sources.schemas import schema_of

MAX_FAN_OUT = 8_192

REQUEST_SCHEMA = schema_of(
    receiver=LongType(), sender=LongType(), key_gaps=BinaryType(), counts=BinaryType()
)
_REPLY_SCHEMA = schema_of(
    receiver=LongType(), sender=LongType(), totals=BinaryType(), n_distinct=LongType()
)


@dataclass(frozen=True)
class Hop:
    """A shuffle stage that partitions keys into ``n_ranges`` and each range's senders across ``n_peers`` receivers."""

    n_ranges: int
    n_peers: int

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request row per key range. The keys must be sorted ascending and are delta-encoded."""
        ranges, starts = np.unique(
            (keys >> 32) * np.uint64(self.n_ranges) >> 32, return_index=True
        )
        peer = mix_bits(np.array([sender], np.uint64)) % self.n_peers
        return pa.record_batch(
            {
                "receiver": (ranges * self.n_peers + peer).astype(np.int64),
                "sender": np.full(len(ranges), sender, np.int64),
                "key_gaps": [
                    compress_integers(np.diff(part, prepend=np.uint64(0)))
                    for part in np.split(keys, starts[1:])
                ],
                "counts": [
                    compress_integers(part) for part in np.split(counts, starts[1:])
                ],
            }
        )


def plan_hops(n_receivers: int) -> list[Hop]:
    """Plan the fewest hops, each with at least ``n_receivers``, that route all counts for a key to one receiver."""
    n_hops = max(1, math.ceil(math.log(n_receivers, MAX_FAN_OUT)))
    fan_out = math.ceil(n_receivers ** (1 / n_hops))
    return [
        Hop(fan_out**hop, fan_out ** (n_hops - hop)) for hop in range(1, n_hops + 1)
    ]


def answer_requests(
    requests: DataFrame, remaining_hops: Sequence[Hop], n_tasks: int
) -> DataFrame:
    """Return one reply per request in a hop. The ``n_distinct`` column sums to the training vocabulary size."""
    grouped_requests = repartition_and_group(requests, "receiver", n_tasks)
    if not remaining_hops:
        return grouped_requests.applyInArrow(_aggregate_totals, _REPLY_SCHEMA)

    def forward_requests(inbox: pa.Table) -> pa.Table:
        aggregated = _AggregatedCounts(inbox)
        return pa.table(
            remaining_hops[0].requests(
                inbox["receiver"][0].as_py(), aggregated.keys, aggregated.counts
            )
        )

    def relay_replies(inbox: pa.Table, replies: pa.Table) -> pa.Table:
        return _AggregatedCounts(inbox).replies(
            unpack_reply_totals(replies), pc.sum(replies["n_distinct"]).as_py()
        )

    next_hop_replies = answer_requests(
        grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA),
        remaining_hops[1:],
        n_tasks,
    )
    return grouped_requests.cogroup(
        repartition_and_group(next_hop_replies, "sender", n_tasks)
    ).applyInArrow(relay_replies, _REPLY_SCHEMA)


def repartition_and_group(rows: DataFrame, key: str, n_tasks: int) -> GroupedData:
    """Group by ``key`` in ``n_tasks`` partitions, so parallelism can follow data size instead of the session setting."""
    return rows.repartition(n_tasks, key).groupBy(key)


def unpack_reply_totals(replies: pa.Table) -> np.ndarray:
    """Decompress the totals in one sender's replies. They follow its key order, so replies can omit the keys."""
    return np.concatenate(
        [
            decompress_integers(totals)
            for totals in replies.sort_by("receiver")["totals"].to_pylist()
        ]
    )


class _AggregatedCounts:
    """The sorted distinct ``keys`` in one receiver's requests, with their summed ``counts``."""

    def __init__(self, inbox: pa.Table):
        request_keys = [
            np.cumsum(decompress_integers(deltas, np.uint64))
            for deltas in inbox["key_gaps"].to_pylist()
        ]
        self._inbox = inbox
        self._ends = np.cumsum([len(part) for part in request_keys])
        self.keys, self._found = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(
            self.counts,
            self._found,
            np.concatenate(
                [decompress_integers(part) for part in inbox["counts"].to_pylist()]
            ),
        )

    def replies(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Build one reply per request from the per-key totals. Only the first reply carries ``n_distinct``."""
        totals_by_request = np.split(totals[self._found], self._ends[:-1])
        return pa.table(
            {
                "receiver": self._inbox["receiver"],
                "sender": self._inbox["sender"],
                "totals": [
                    compress_integers(request_totals)
                    for request_totals in totals_by_request
                ],
                "n_distinct": [n_distinct] + [0] * (len(totals_by_request) - 1),
            }
        )


def _aggregate_totals(inbox: pa.Table) -> pa.Table:
    """Build the final hop's replies, where aggregated counts are the corpus totals. Even keys identify unigrams."""
    aggregated = _AggregatedCounts(inbox)
    return aggregated.replies(
        aggregated.counts, np.count_nonzero(aggregated.counts[aggregated.keys % 2 == 0])
    )
