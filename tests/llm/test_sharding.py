"""Test that sharding produces exact shard sizes, preserves every row and shuffles uniformly."""

import math
import time
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from curvewatch.llm.sharding import (
    draw_without_replacement,
    sample_partition_allocation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)


@pytest.mark.parametrize("n_shards", [1, 4, 50])
def test_assigns_each_row_a_unique_slot(spark, n_shards):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).repartition(40)
    sharded = shuffle_into_shards(
        docs.selectExpr("*", "'old' AS shard"), n_shards
    ).collect()
    assert Counter(row[:-2] for row in sharded) == Counter(docs.collect())
    assert sorted((row.slot, row.shard) for row in sharded) == [
        divmod(n, n_shards) for n in range(len(sharded))
    ]


def test_handles_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    def collect_assignments(seed):
        return np.array(
            shuffle_into_shards(spark.range(20_000, numPartitions=5), 4, seed)
            .orderBy("id")
            .collect()
        ).T

    ids, shards, slots = baseline = collect_assignments(1)
    assert (baseline == collect_assignments(1)).all() and (
        shards == collect_assignments(2)[1]
    ).mean() == pytest.approx(1 / 4, abs=0.02)
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 4, abs=0.02)
    assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.03
    source_partitions = ids[np.lexsort((slots, shards))] // 4_000
    assert (source_partitions[1:] == source_partitions[:-1]).mean() == pytest.approx(
        1 / 5, abs=0.02
    )


def test_allocation_matrix_has_exact_marginals_beyond_a_billion_rows():
    partition_sizes = np.array([0, 3, 7 * 10**10, 5, 0, 3 * 10**10, 1])
    shard_sizes = np.array([5 * 10**10, 9, 0, 5 * 10**10])
    matrix = np.array(
        [
            sample_partition_allocation(index, partition_sizes, shard_sizes, seed=3)
            for index in range(len(partition_sizes))
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == partition_sizes).all()
        and (matrix.sum(axis=0) == shard_sizes).all()
    )


def test_allocation_distribution_matches_uniform_permutations():
    partition_sizes = np.array([2, 1, 3])
    shard_sizes = np.array([3, 2, 1])
    n_trials = 4_000
    partition_ids, shard_ids = (
        np.repeat(range(3), sizes) for sizes in (partition_sizes, shard_sizes)
    )
    exact_counts = Counter(
        tuple(np.bincount(3 * partition_ids + permutation, minlength=9))
        for permutation in permutations(shard_ids)
    )
    matrices = (
        [
            sample_partition_allocation(index, partition_sizes, shard_sizes, seed)
            for index in range(3)
        ]
        for seed in range(n_trials)
    )
    observed_counts = Counter(tuple(np.concatenate(matrix)) for matrix in matrices)
    assert set(observed_counts) == set(exact_counts)
    for matrix, count in exact_counts.items():
        expected = count / exact_counts.total() * n_trials
        assert abs(observed_counts[matrix] - expected) < 4 * math.sqrt(expected)


def test_sampling_one_allocation_is_fast_with_800_000_partitions():
    partition_sizes = np.full(800_000, 64_000)
    start_time = time.process_time()
    assert (
        sample_partition_allocation(
            654_321, partition_sizes, np.full(1_024, 50_000_000), seed=0
        ).sum()
        == 64_000
    )
    assert time.process_time() - start_time < 1


def test_draws_follow_hypergeometric_distribution():
    group_sizes, n_trials = np.array([2, 3, 5]), 6_000
    observed_counts = Counter(
        tuple(draw_without_replacement(group_sizes, 4, [seed]))
        for seed in range(n_trials)
    )
    for sample, count in observed_counts.items():
        probability = math.prod(map(math.comb, group_sizes, sample)) / math.comb(10, 4)
        assert abs(count - probability * n_trials) < 4 * math.sqrt(
            probability * n_trials
        )


def test_write_shards_round_trips_and_refuses_to_overwrite(spark, output_dir):
    sharded = shuffle_into_shards(spark.range(100), 3)
    write_shards(sharded, output_dir)
    assert sorted(
        spark.read.parquet(output_dir).select(*sharded.columns).collect()
    ) == sorted(sharded.collect())
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in Path(output_dir).rglob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    with pytest.raises(AnalysisException):
        write_shards(sharded, output_dir)
