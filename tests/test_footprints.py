"""Tests for the shuffle, sort and checkpoint costs of large jobs.

All data is synthetic. A low rows-per-task setting makes the jobs treat it as large input.
"""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from curvewatch.jobs import all_jobs
from curvewatch.models import mobility_effects
from curvewatch.operators.clustering import k_means
from curvewatch.operators.partitioning import ROWS_PER_TASK_SETTING
from curvewatch.session import temporary_settings
from curvewatch.sources.mobility import (
    area_reports,
    distinct_reports,
    read_mobility,
    typed_values,
)
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import checkpoint
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    movement,
    on,
    get_physical_plan,
    get_shuffle_write_bytes,
    write_datasets,
)

JOBS = all_jobs()
N_AREAS, N_DAYS = 60, 100
N_ROWS = N_AREAS * N_DAYS


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    randint = random.Random(1).randint
    rows = [
        movement(
            "A",
            on("04-01", day),
            f"R{area}",
            **{category: randint(-90, 60) for category in CATEGORIES},
        )
        for area in range(N_AREAS)
        for day in range(N_DAYS)
    ]
    return write_datasets(tmp_path_factory.mktemp("varied"), mobility_reports=rows)


def override_rows_per_task(spark, n_rows):
    return temporary_settings(spark, {ROWS_PER_TASK_SETTING: str(n_rows)})


def test_decomposition_shuffle_size_is_bounded(spark, varied_dir):
    with override_rows_per_task(spark, 1_000):
        components_df = JOBS["decompose_mobility_series"](spark, varied_dir)
        assert len(components_df.collect()) == len(CATEGORIES) * N_ROWS
        assert get_shuffle_write_bytes(components_df) < 14 * N_ROWS


def test_deduplication_encoding_preserves_raw_values(spark, datasets):
    # Synthetic values covering encoding boundaries, alternative formats of the same number, delimiters and escapes.
    raw_values = [
        None,
        "",
        "NA",
        "NaN",
        -101,
        -100,
        0,
        "-0",
        5,
        "05",
        "5\n",
        899,
        900,
        "9" * 9,
        "9" * 10,
    ]
    raw_values += [",", "5,", "%c", "é"]
    rows = [
        movement(
            "A",
            "04-01",
            region,
            retail_and_recreation=a,
            grocery_and_pharmacy=b,
            residential=a,
        )
        for region in (None, "")
        for a in raw_values
        for b in raw_values
    ]
    reports_df = read_mobility(spark, datasets(mobility_reports=rows * 2))
    with override_rows_per_task(spark, 100), temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        distinct_df = distinct_reports(reports_df)
        assert "MapInArrow" in get_physical_plan(distinct_df)
        assert_same_rows(
            distinct_df,
            area_reports(reports_df).distinct().select("*", *typed_values()),
        )


def test_gap_filling_uses_single_sort(spark, datasets):
    days = {
        0: ("NA", 4),
        1: (2, None),
        4: ("", None),
        7: (8, None),
        40: (None, -950),
        42: ("NA", "NA"),
    }
    rows = [
        movement("A", on("04-01", day), parks=parks, workplaces=work)
        for day, (parks, work) in days.items()
    ]
    data = datasets(mobility_reports=[*rows, movement("B", "04-01", every=1)])
    with override_rows_per_task(spark, 100):
        assert (
            get_physical_plan(JOBS["fill_mobility_gaps"](spark, data)).count("Sort [")
            == 1
        )
        assert_matches_sql(spark, JOBS["fill_mobility_gaps"], data)


def test_monthly_trend_range_partitions_scale_with_row_count(
    spark, varied_dir, output_dir
):
    input_dfs = {"mobility_reports": checkpoint(read_mobility(spark, varied_dir))}
    with override_rows_per_task(spark, 20):
        JOBS["mobility_monthly_trend"](spark, input_dfs, output_dir)
    positions_by_file = [
        pq.ParquetFile(path).read()["position"].to_pylist()
        for path in sorted(Path(output_dir).rglob("part-*"))
    ]
    assert sum(positions_by_file, []) == list(range(1, 4 * N_AREAS + 1))
    assert max(map(len, positions_by_file)) <= 40


def test_k_means_evaluates_input_once_and_repartitions(spark):
    n_udf_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def to_coordinate(number):
        n_udf_calls.add(1)
        return float(number)

    with override_rows_per_task(spark, 20):
        clustered_df = k_means(
            spark.range(200, numPartitions=2).select(to_coordinate("id").alias("x")),
            ["x"],
            2,
        )
    assert sorted(clustered_df.collect()) == [
        (float(number), number // 100) for number in range(200)
    ]
    assert n_udf_calls.value == 200
    assert clustered_df.rdd.getNumPartitions() == 10


def test_adjusted_index_checkpoint_size_is_bounded(spark, varied_dir, monkeypatch):
    checkpoint_sizes = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        latest_rdd_dir = max(
            checkpoint_dir.glob("rdd-*"),
            key=lambda path: int(path.name.removeprefix("rdd-")),
        )
        checkpoint_sizes.append(
            sum(part.stat().st_size for part in latest_rdd_dir.glob("part-*"))
        )
        return checkpointed_df

    monkeypatch.setattr(mobility_effects, "checkpoint", checkpoint_spy)
    assert JOBS["adjusted_mobility_index"](spark, varied_dir).count() == N_DAYS
    assert 0 < sum(checkpoint_sizes) < 7 * N_ROWS


def test_daily_country_aggregation_partitions_scale_with_input_size(spark, varied_dir):
    def count_aggregation_partitions(rows_per_task):
        with override_rows_per_task(spark, rows_per_task):
            plan = get_physical_plan(
                JOBS["mobility_during_measures"](spark, varied_dir)
            )
        return min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(country_region#\d+, date#\d+, (\d+)\)", plan
                ),
            )
        )

    assert count_aggregation_partitions(500) >= N_ROWS / 500
    assert count_aggregation_partitions(50) >= N_ROWS / 50


@pytest.fixture
def shuffled_for_first_table(spark, varied_dir, output_dir, monkeypatch):
    """Return a function that runs a job and reports the shuffle write bytes for the first table it writes."""
    shuffle_sizes = []
    original_replace = TransactionalTable.replace

    def replace_spy(table, df, *args, **kwargs):
        if not shuffle_sizes:
            df.collect()
            shuffle_sizes.append(get_shuffle_write_bytes(df))
        original_replace(table, df, *args, **kwargs)

    def run_job(job_name):
        with override_rows_per_task(spark, 1_000):
            assert JOBS[job_name](spark, varied_dir, output_dir).count() == N_ROWS
        return shuffle_sizes[0]

    monkeypatch.setattr(TransactionalTable, "replace", replace_spy)
    return run_job


def test_mobility_load_shuffle_size_is_bounded(shuffled_for_first_table):
    assert shuffled_for_first_table("load_mobility_reports") < 14 * N_ROWS


def test_release_merge_base_load_shuffle_size_is_bounded(shuffled_for_first_table):
    assert shuffled_for_first_table("merge_mobility_releases") < 14 * N_ROWS
