"""Test SimHash fingerprints, vantage-point tree search and near-duplicate grouping against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from curvewatch.llm import lookups, vantage_tree
from curvewatch.llm.components import reduce_to_star_edges, connected_components
from curvewatch.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_pairs,
)
from curvewatch.llm.vantage_tree import HammingIndex, VantageTree
from curvewatch.session import temporary_settings
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)


def reference_simhash(text) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_pairs(points: np.ndarray, radius: int) -> list[tuple]:
    within_radius = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    return sorted(
        (points[i], points[j])
        for i, j in zip(*np.nonzero(within_radius))
        if points[i] < points[j]
    )


def generate_test_fingerprints() -> np.ndarray:
    """Generate random fingerprints, a neighbour of each at Hamming distance 1-3, and a radius-2 ball over the top 30 bits."""
    rng = random.Random(4)
    points = [rng.getrandbits(64) for _ in range(900)]
    points += [
        point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        for point in points
    ]
    points += [
        sum(1 << bit for bit in bits)
        for n_bits in range(3)
        for bits in combinations(range(34, 64), n_bits)
    ]
    return np.array(sorted(set(points)), np.uint64)


@pytest.mark.parametrize("radius, shard_size", [(0, 50), (2, 50), (3, 10_000)])
def test_sharded_search_finds_each_pair_exactly_once(spark, radius, shard_size):
    points = generate_test_fingerprints().astype(np.int64)
    fingerprints = spark.createDataFrame(
        [(point,) for point in points.tolist()], "fingerprint long"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        pairs = find_near_pairs(fingerprints, radius, shard_size).collect()
    assert sorted(tuple(sorted(pair)) for pair in pairs) == reference_near_pairs(
        points, radius
    )


def test_search_with_small_frontier_matches_brute_force(monkeypatch):
    monkeypatch.setattr(vantage_tree, "MAX_FRONTIER", 100)
    points = generate_test_fingerprints()
    pairs = np.hstack(list(HammingIndex(points).within(points, 2)))
    assert sorted(
        (left, right) for left, right in pairs.T if left < right
    ) == reference_near_pairs(points, 2)


def test_tree_is_balanced_and_prunes_search():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    tree = VantageTree(points, depth=9)
    assert np.bincount(tree.home(points)).max() < 3 * len(points) / tree.n_leaves
    assert (
        sum(len(leaves) for _, leaves in tree.reach(points, 2))
        < 0.05 * len(points) * tree.n_leaves
    )


def test_connected_components_on_chain_star_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_SLICE", 100)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(-100, 100)] + [
        (9_000, node) for node in range(8_000, 8_300)
    ]
    edges += [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)
    ] + [(777, 777)]
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )
    assert (
        sorted(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
    assert sorted(map(tuple, reduce_to_star_edges(np.array(edges).T).T)) == expected


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return edge-case rows plus successive one-word edits of a text, which form a transitive near-duplicate chain."""
    words = split_words(generate_prose(99, 900))
    versions = []
    for step in range(60):
        words[step * 15] = f"changed{step}"
        versions.append((1_000 - step, " ".join(words), "en", "src0", 0))
    return [
        *make_edge_case_documents(),
        *versions,
        (500, generate_prose(3, 51).upper().replace("É", "é"), "en", "src0", 0),
    ]


def reference_simhash_groups(corpus) -> dict:
    fingerprints = {text: reference_simhash(text) for _, text, *_ in corpus}
    roots = reference_connected_components(
        [
            (a, b)
            for a in fingerprints.values()
            for b in fingerprints.values()
            if (a ^ b).bit_count() <= 2
        ]
    )
    assert any(
        (fingerprint ^ root).bit_count() > 2 for fingerprint, root in roots.items()
    )
    return {
        text: (fingerprint, roots[fingerprint])
        for text, fingerprint in fingerprints.items()
    }


def test_grouping_and_deduplication_match_brute_force(spark, corpus):
    groups = reference_simhash_groups(corpus)
    ids_by_root = {
        root: [row[0] for row in corpus if groups[row[1]][1] == root]
        for _, root in groups.values()
    }
    min_id_by_root = {
        root: min(set(doc_ids) - {None}, default=None)
        for root, doc_ids in ids_by_root.items()
    }
    docs = add_conflicting_columns(
        documents(spark, corpus), "fingerprint", "component_id"
    )

    grouped = group_near_duplicates(docs, shard_size=8).collect()
    expected = [
        (doc_id, groups[text][0], min_id_by_root[groups[text][1]])
        for doc_id, text, *_ in corpus
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in grouped
    ) == Counter(expected)

    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(
        (groups[row.text][1], row.doc_id) for row in deduplicated
    ) == Counter(min_id_by_root.items())
    assert set(deduplicated) <= set(docs.collect())


def test_slicing_large_groups_preserves_results(spark, corpus, monkeypatch):
    docs = documents(
        spark, [*corpus, *[(2_000 + index, corpus[0][1]) for index in range(50)]]
    )
    expected = Counter(group_near_duplicates(docs).collect())
    monkeypatch.setattr(lookups, "ROWS_PER_SLICE", 2)
    assert Counter(group_near_duplicates(docs).collect()) == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
