"""Tests that bucketed tables avoid shuffles and keep the guarantees of other transactional tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from curvewatch.crosscheck import build_crosscheck_sql
from curvewatch.plans.cases.bucketed import (
    get_bucketed_case_table,
    load_bucketed_cases,
    waves_from_buckets,
)
from curvewatch.plans.cases.trends import rolling_weekly_cases
from curvewatch.plans.cases.waves import flattened_curves, second_waves
from curvewatch.plans.loading.store import bucket_stored_cases, open_store
from curvewatch.plans.loading.updates import upsert_case_revisions
from curvewatch.sources.bucketed import choose_bucket_count
from tests.messy_data import generate_messy_datasets
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    in_order,
    get_physical_plan,
    make_revision,
    rows_of,
    series,
)


def test_bucket_count_scales_with_row_count():
    assert [
        choose_bucket_count(n_rows, 6) for n_rows in (0, 64_000_000, 64_000_001, 10**15)
    ] == [8, 8, 16, 65_536]


def test_time_series_jobs_on_bucketed_table_avoid_shuffle(spark, datasets, output_dir):
    data = datasets(**generate_messy_datasets(seed=2))
    load_bucketed_cases(spark, data, output_dir, n_buckets=4)
    files = list(Path(output_dir).glob("bucketed_cases/commit=*/part-*"))
    assert 1 < len(files) <= 4
    for keys in (
        in_order(pq.read_table(file, columns=["location", "date"])) for file in files
    ):
        assert keys == sorted(set(keys))

    # Simulate a new session, which would not have the writer's catalog entries.
    for table in spark.catalog.listTables(pattern="buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    for job in (flattened_curves, second_waves, rolling_weekly_cases):
        result = job(spark, open_store(spark, output_dir))
        assert "Exchange" not in get_physical_plan(
            result
        ) and "Exchange" in get_physical_plan(job(spark, data))
        assert_same_rows(
            result, run_duckdb_query(data, build_crosscheck_sql(job.__name__))
        )


def test_buckets_are_reused_for_new_thresholds_and_rebuilt_for_new_input(
    spark, datasets, output_dir
):
    data = datasets(
        case_reports=series("A", [0] * 15 + [9])
        + series("B", [0] * 14 + [51])
        + series("C", [0, 0, 1])
    )
    result = waves_from_buckets(spark, data, output_dir)
    assert rows_of(result) == [
        ("A", 15, True, False),
        ("B", 14, False, True),
    ] and "Exchange" not in get_physical_plan(result)
    assert rows_of(waves_from_buckets(spark, data, output_dir, min_streak=2, above=0))[
        2
    ] == ("C", 2, False, True)
    assert get_bucketed_case_table(spark, output_dir).stored.manifest().version == 1
    assert rows_of(waves_from_buckets(spark, datasets(), output_dir)) == []


def test_sql_location_filter_prunes_to_one_bucket(spark, datasets, output_dir):
    data = datasets(case_reports=series("A", [1, 2]) + series("B", [4]))
    load_bucketed_cases(
        spark, data, output_dir, n_buckets=8, view="default.case_series"
    )
    total = spark.sql(
        "SELECT location, sum(new_cases) FROM case_series WHERE location = 'A' GROUP BY location"
    )
    assert rows_of(total) == [("A", 3)]
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        total
    ) and "Exchange" not in get_physical_plan(total)


def test_store_uses_buckets_only_when_up_to_date(spark, datasets, output_dir):
    def get_rows_and_shuffle_flag() -> tuple[list, bool]:
        result = flattened_curves(spark, open_store(spark, output_dir))
        return rows_of(result), "Exchange" in get_physical_plan(result)

    reports = series("A", [0] * 15)
    upsert_case_revisions(spark, datasets(case_reports=reports), output_dir)
    bucket_stored_cases(spark, output_dir)
    assert get_rows_and_shuffle_flag() == ([("A", 15)], False)
    revised_data = datasets(
        case_reports=reports,
        case_revisions=[make_revision(1, "08-14 10:00", "A", "04-16")],
    )
    upsert_case_revisions(spark, revised_data, output_dir)
    assert get_rows_and_shuffle_flag() == ([("A", 16)], True)
    bucket_stored_cases(spark, output_dir)
    assert get_rows_and_shuffle_flag() == ([("A", 16)], False)


def test_failed_write_preserves_previous_buckets(spark, output_dir):
    table = get_bucketed_case_table(spark, output_dir)
    table.replace(spark.range(2), ["id"], [], 2)
    with pytest.raises(Exception, match="stop"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "stop").isNull()),
            ["id"],
            [],
            4,
        )
    assert rows_of(table.read()) == [(0,), (1,)]
