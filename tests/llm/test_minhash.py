"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curvewatch.llm import minhash
from curvewatch.llm.inverted_lists import InvertedIndex
from curvewatch.llm.minhash import group_similar_texts
from curvewatch.llm.queries import resembling_groups
from curvewatch.llm.resemblance import MinHashSimilarity
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows_of


def reference_duplicate_groups(rows, shingle_size: int) -> Counter:
    tokenized_texts = [split_words(lower_ascii(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        if n_common and 100 * n_common >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        ):
            merged = groups[left] | groups[right]
            for index in merged:
                groups[index] = merged
    component_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles), component_id, component_id == row[0])
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_number_sequence_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


@given(
    st.lists(st.sets(st.integers(0, 70), min_size=1), min_size=2, max_size=30),
    st.integers(1, 30),
)
def test_prefix_and_skip_merge_finds_exactly_the_signatures_meeting_threshold(
    key_sets, min_matches
):
    probe, *indexed_sets = key_sets
    inverted_index = InvertedIndex([np.array(list(keys)) for keys in indexed_sets])
    actual = inverted_index.matches(
        np.array(list(probe)), min_matches, lambda indices: indices != 1
    )
    assert sorted(actual) == [
        i
        for i, keys in enumerate(indexed_sets)
        if len(keys & probe) >= min_matches and i != 1
    ]


def test_match_counts_follow_binomial_distribution_used_for_threshold():
    similarity = MinHashSimilarity(shingle_words=1)

    def compute_signature(start: int) -> np.ndarray:
        return np.frombuffer(
            similarity.sign(make_number_sequence_text(start, start + 45).encode())[2],
            "<u8",
        )

    match_counts = np.array(
        [
            (compute_signature(start) == compute_signature(start + 5)).sum()
            for start in range(0, 300_000, 100)
        ]
    )
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert match_counts.std() == pytest.approx(math.sqrt(128 * 0.8 * 0.2), abs=0.3)
    assert (
        75 < similarity.min_matches <= match_counts.min()
        and MinHashSimilarity(threshold=1).min_matches == 128
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = reference_duplicate_groups(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 4
    )
    assert Counter(rows_of(resembling_groups(spark, sample_dir))) == expected
    assert sum(not row[3] for row in expected) > 50


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    # Sharing 40 of 50 shingles exactly meets the threshold; 39 of 49 does not. Spans 1 and 3 match only transitively.
    spans = [(0, 49), (5, 54), (10, 59), (1_000, 1_048), (1_005, 1_053)]
    rows = [
        *make_edge_case_documents(),
        *enumerate((make_number_sequence_text(*span) for span in spans), 200),
    ]
    rows += [
        (300, "two\twords"),
        (301, "ONE"),
        (None, generate_prose(7, 79)),
        (302, edited(generate_prose(-1, 70_000), 500, 0)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "node", "text_key", "kept", "keys"
    )
    result = Counter(rows_of(group_similar_texts(docs_df)))
    assert result == reference_duplicate_groups(rows, 5)
    assert sorted(row[2] for row in result if row[0] in range(200, 303)) == [
        103,
        104,
        110,
        200,
        200,
        200,
        203,
        204,
    ]


def test_small_blocks_preserve_groups_with_large_clusters_and_shared_passages(spark):
    texts = [
        edited(generate_prose(cluster, 160), seed % 4 + cluster, seed)
        for cluster in range(3)
        for seed in range(70)
    ]
    texts += [
        f"{generate_prose(9, 150)} {generate_prose(100 + seed, 8 + seed)}"
        for seed in range(50)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = reference_duplicate_groups(rows, 5)
    assert (
        Counter(
            rows_of(group_similar_texts(documents(spark, rows), block_bytes=20_000))
        )
        == expected
    )
    assert 20 < sum(row[3] for row in expected) < 150


def test_large_near_duplicate_cluster_needs_about_one_block_assignment_per_document(
    spark, monkeypatch
):
    assignment_counts = []
    original_search = minhash._BlockJoin._search

    def count_and_search(block_join, assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_search(block_join, assignments_df)

    monkeypatch.setattr(minhash._BlockJoin, "_search", count_and_search)
    base_text = generate_prose(0, 200)
    docs_df = documents(
        spark, [(seed, edited(base_text, 1, seed)) for seed in range(2_000)]
    )
    assert {
        row.component_id
        for row in group_similar_texts(docs_df, block_bytes=50_000).collect()
    } == {0}
    assert sum(assignment_counts) < 2_500


def test_empty_input_returns_no_groups(spark):
    assert resembling_groups(spark, {"documents": documents(spark, [])}).collect() == []
