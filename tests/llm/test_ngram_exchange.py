"""Tests for single-hop and multi-hop n-gram count exchange against locally computed totals."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from curvewatch.llm import ngram_exchange
from curvewatch.llm.ngram_exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    answer_requests,
    plan_hops,
    unpack_reply_totals,
)


@pytest.mark.parametrize("fan_out, n_hops", [(20, 1), (5, 2), (3, 3)])
def test_each_sender_receives_totals_for_its_keys(
    spark, monkeypatch, capsys, fan_out, n_hops
):
    monkeypatch.setattr(ngram_exchange, "MAX_FAN_OUT", fan_out)
    first_hop, *later_hops = plan_hops(20)
    assert len(later_hops) == n_hops - 1

    rng = np.random.default_rng(0)
    requests_by_sender = {}
    totals = Counter()
    key_pool = np.append(
        rng.integers(0, 2**64, 300, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    for sender in range(30):
        keys = np.unique(rng.choice(key_pool, 1 + 10 * sender))
        counts = rng.integers(0, 2, len(keys)) * 2**33
        requests_by_sender[sender] = keys, counts
        totals.update(dict(zip(keys.tolist(), counts.tolist())))

    def emit_requests(batches):
        for sender in (
            sender_id for batch in batches for sender_id in batch["id"].to_pylist()
        ):
            yield first_hop.requests(sender, *requests_by_sender[sender])

    replies_df = answer_requests(
        spark.range(30, numPartitions=2).mapInArrow(emit_requests, REQUEST_SCHEMA),
        later_hops,
        6,
    )
    replies = replies_df.toArrow()
    for sender, (keys, _) in requests_by_sender.items():
        sender_replies = replies.filter(pc.field("sender") == sender)
        assert len(sender_replies) <= fan_out
        assert unpack_reply_totals(sender_replies).tolist() == [
            totals[key] for key in keys.tolist()
        ]
    assert pc.sum(replies["n_distinct"]).as_py() == sum(key % 2 == 0 for key in +totals)

    # The reply path rereads each hop's requests, so it must reuse the exchange instead of recomputing them.
    replies_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") >= n_hops - 1


@pytest.mark.parametrize(
    "n_receivers, n_hops",
    [(1, 1), (MAX_FAN_OUT, 1), (MAX_FAN_OUT + 1, 2), (40_000_000, 2)],
)
def test_hops_have_enough_receivers_and_bounded_fan_out(n_receivers, n_hops):
    hops = plan_hops(n_receivers)
    assert (
        len(hops) == n_hops
        and hops[0].n_ranges <= MAX_FAN_OUT
        and hops[-1].n_peers == 1
    )
    assert all(
        n_receivers <= hop.n_ranges * hop.n_peers < 1.1 * n_receivers for hop in hops
    )
