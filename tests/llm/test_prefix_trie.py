"""Tests for the prefix trie against a tuple-based Python reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, split, when

from curvewatch.llm.digests import digest_sorted_ids
from curvewatch.llm.node_table import RECORD_COLUMNS, count_nodes
from curvewatch.llm.perfect_hash import ABSENT, PerfectHash
from curvewatch.llm.prefix_trie import TrieLayout, build_prefix_trie
from curvewatch.llm.queries import shared_prefixes, summarize_trie
from curvewatch.session import temporary_settings
from tests.llm.support import add_conflicting_columns
from tests.support import rows_of

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sha256_of_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        counts = (
            len(ids),
            parents.count(node),
            sum(prefix not in parents for prefix in subtree),
            saved_bytes,
        )
        terminal_ids_digest = sha256_of_ids(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        rows.append(
            (
                min(ids),
                len(node),
                min(ids_by_prefix[node[:-1]]) if node else None,
                *counts,
                terminal_ids_digest,
            )
        )
    return sorted(rows)


def build_test_trie(spark, conversations, **options):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    ).coalesce(1)
    return build_prefix_trie(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA).coalesce(3), ids_df, **options
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50)
        ),
        max_size=300,
    )
)
def test_perfect_hash_is_minimal_and_reports_unknown_keys_as_absent(pairs):
    keys = np.array(pairs, np.int64).reshape(-1, 2)
    table = PerfectHash(keys)
    assert set(table.slots(keys)) == set(range(len(set(pairs))))
    assert (table.keys[table.slots(keys)] == keys).all()
    assert (table.slots(keys + [4, 0]) == ABSENT).all()


def test_detects_prefix_hash_collision():
    records = pa.table(dict.fromkeys(RECORD_COLUMNS, [0, 0]) | {"parent_high": [1, 2]})
    with pytest.raises(ValueError, match="another seed"):
        count_nodes(records)


def test_trie_matches_hand_computed_values(spark):
    prompt = ("user", "héllo")
    yes_reply = ("assistant", "yes")
    no_reply = ("assistant", "no")
    trie = build_test_trie(
        spark,
        {
            9: [prompt, yes_reply],
            10: [prompt, yes_reply],
            4: [prompt, no_reply],
            7: [prompt],
            2: [("system", "héllo")],
            1: [],
        },
    )
    assert rows_of(summarize_trie(trie)) == [
        (1, 0, None, 6, 2, 3, 21, sha256_of_ids([1])),
        (2, 1, 1, 1, 0, 1, 0, sha256_of_ids([2])),
        (4, 1, 1, 4, 2, 2, 21, sha256_of_ids([7])),
        (4, 2, 4, 1, 0, 1, 0, sha256_of_ids([4])),
        (9, 2, 4, 2, 0, 1, 3, hashlib.sha256(b"9,10").hexdigest()),
    ]


@pytest.mark.parametrize(
    "layout", [TrieLayout(), TrieLayout(band_turns=3, shard_turns=20, fan_in=3)]
)
def test_trie_matches_reference_for_any_layout(spark, layout):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("usera", "")]
    conversations = {
        conv_id: rng.choices(turns, [12, 3, 1, 1], k=rng.randrange(11))
        for conv_id in range(-20, 200)
    }
    conversations |= dict.fromkeys(range(1_000, 1_120), turns + turns[:2]) | {
        500: turns * 12
    }
    with temporary_settings(spark, MULTI_PARTITION_SETTINGS):
        trie = build_test_trie(spark, conversations, layout=layout)
        assert rows_of(summarize_trie(trie)) == reference_trie(conversations)
    nodes = {row.node: row for row in trie.nodes.collect()}
    for row in nodes.values():
        assert not row.depth or nodes[row.parent][2:4] == (
            row.parent_conv_id,
            row.depth - 1,
        )


def test_job_matches_reference_on_sample_data(spark, sample_root):
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows_of(
        pq.read_table(sample_root / "sf0.001/conversations.parquet")
    ):
        conversations[conv_id].append((role or "", text or ""))
    assert rows_of(
        shared_prefixes(spark, str(sample_root / "sf0.001"))
    ) == reference_trie(conversations)


def test_handles_nulls_duplicates_ties_and_conflicting_columns(spark):
    rows = [
        (1, None, None, "x"),
        (1, 0, "user", None),
        (1, 0, "user", None),
        (None, 0, "user", "lost"),
    ]
    rows += [(2, 5, "", "x"), (2, 6, "user", ""), (2, 7, "user", "")]
    rows += [
        (3, 0, "user", "one"),
        (3, 0, "user", "two"),
        (4, 1, "user", "two"),
        (4, 1, "user", "one"),
    ]
    rows += [
        (5, 0, "user", "x" * 1_000_000 + "a"),
        (6, 0, "user", "x" * 1_000_000 + "b"),
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA).coalesce(2),
        "depth",
        "content",
        "size",
        "band",
    )
    conversations = dict.fromkeys([1, 2], [("", "x"), ("user", ""), ("user", "")])
    conversations |= dict.fromkeys([3, 4], [("user", "one"), ("user", "two")]) | {
        row[0]: [row[2:]] for row in rows[-2:]
    }
    assert rows_of(summarize_trie(build_prefix_trie(turns_df))) == reference_trie(
        conversations
    )


def test_supports_custom_token_counts(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a b c"), (2, 0, "user", "a b c")], CONVERSATION_SCHEMA
    ).coalesce(1)
    nodes_df = build_prefix_trie(turns_df, tokens=size(split("text", " "))).nodes
    assert rows_of(nodes_df.select("depth", "n_tokens", "saved_tokens")) == [
        (0, 0, 3),
        (1, 3, 3),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert (
        shared_prefixes(
            spark, {"conversations": spark.createDataFrame([], CONVERSATION_SCHEMA)}
        ).collect()
        == []
    )


def test_hashes_large_id_group_in_sorted_order(spark):
    ids_df = spark.range(-500, 45_000).select(
        when(col("id") % 9 > 0, "hot").otherwise("cold").alias("key"), "id"
    )
    ids_by_key = defaultdict(list)
    for key, row_id in ids_df.collect():
        ids_by_key[key].append(row_id)
    with temporary_settings(spark, MULTI_PARTITION_SETTINGS):
        digests = dict(digest_sorted_ids(ids_df, "key", "id", "digest").collect())
    assert digests == {key: sha256_of_ids(ids) for key, ids in ids_by_key.items()}
