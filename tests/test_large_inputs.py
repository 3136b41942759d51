"""Task counts scale with input size. A low rows-per-task setting makes the synthetic data behave like a large input."""

import uuid
from contextlib import nullcontext
from pathlib import Path

import pytest

from curvewatch.jobs import all_jobs
from curvewatch.operators.partitioning import (
    ROWS_PER_TASK_SETTING,
    STORED_BYTES_PER_ROW,
    distinct_by,
    estimate_shuffle_partitions,
)
from curvewatch.plans.loading.store import open_store, compact_stored_cases
from curvewatch.session import temporary_settings
from curvewatch.sources.cases import case_series, read_cases
from curvewatch.sources.mobility import read_mobility
from curvewatch.sources.stored import TransactionalTable
from tests.messy_data import generate_messy_datasets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    movement,
    on,
    get_physical_plan,
    make_revision,
    rows_of,
    series,
    get_shuffle_write_bytes,
    write_datasets,
)

JOBS = all_jobs()
CASES = "case_reports"
MOBILITY = "mobility_reports"
N_TASKS = 10


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("messy"), **generate_messy_datasets(seed=1)
    )


def simulate_large_input(spark, data_dir, dataset):
    """Return a context manager that lowers rows per task so the dataset needs at least ``N_TASKS`` tasks."""
    n_rows = Path(data_dir, f"{dataset}.parquet").stat().st_size // STORED_BYTES_PER_ROW
    return temporary_settings(spark, {ROWS_PER_TASK_SETTING: str(n_rows // N_TASKS)})


@pytest.fixture
def assert_scales(spark, messy_dir):
    """Assert that a job splits a large input across at least ``N_TASKS`` tasks without changing its result."""

    def assert_job_scales(job_name, dataset, **job_kwargs):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with simulate_large_input(spark, messy_dir, dataset):
                result = JOBS[job_name](spark, messy_dir, **job_kwargs).toArrow()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(
                stage.numTasks
                for stage in map(tracker.getStageInfo, stage_ids)
                if stage
            )
            >= N_TASKS
        )
        assert result.num_rows > 0
        assert_same_rows(result, JOBS[job_name](spark, messy_dir, **job_kwargs))

    return assert_job_scales


def test_shuffle_partitions_scale_with_row_count(spark):
    row_counts = (0, 400_000, 40_000_000, 400_000_000)
    assert [
        estimate_shuffle_partitions(spark.range(1), n_rows) for n_rows in row_counts
    ] == [None, None, 100, 1000]


def test_distinct_by_preserves_nulls_and_special_characters(spark, datasets):
    # Synthetic strings that resemble the delimiters and escape sequences.
    strings = [None, "", ",", "%", "%c", "%p", "%pc", ",%", "1,2", "é\n"]
    rows = [
        movement("A", "04-01", key, parks=a, workplaces=b)
        for key in (None, "")
        for a in strings
        for b in strings
    ]
    data_dir = datasets(mobility_reports=rows * 2)
    reports_df = read_mobility(spark, data_dir)
    with simulate_large_input(spark, data_dir, MOBILITY):
        assert_same_rows(
            distinct_by(reports_df, ["sub_region_1"]), reports_df.distinct()
        )


def test_duplicates_are_removed_before_shuffle(spark, datasets):
    data_dir = datasets(case_reports=series("A", [1, 2]) * 25_000)
    with simulate_large_input(spark, data_dir, CASES):
        daily_df = case_series(read_cases(spark, data_dir), "new_cases")
        assert len(daily_df.collect()) == 2
        assert get_shuffle_write_bytes(daily_df) < 5_000
        assert daily_df.rdd.getNumPartitions() >= N_TASKS


def test_redistribute_case_backlogs_scales(assert_scales):
    assert_scales("redistribute_case_backlogs", CASES)


def test_build_place_database_scales(assert_scales):
    assert_scales("build_place_database", MOBILITY)


def test_build_place_database_shuffles_fact_rows_once(spark, messy_dir, monkeypatch):
    original_replace = TransactionalTable.replace
    plans = {}

    def replace_spy(table, rows):
        plans[Path(table.path).name] = get_physical_plan(rows)
        original_replace(table, rows)

    monkeypatch.setattr(TransactionalTable, "replace", replace_spy)
    with simulate_large_input(spark, messy_dir, CASES):
        JOBS["build_place_database"](spark, messy_dir)
    for plan in (plans["case_facts"], plans["mobility_facts"]):
        # One exchange for the fact rows and one for the IDs.
        assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 2
        assert "Sort" not in plan


@pytest.mark.parametrize("is_large", [False, True])
def test_place_keys_with_nulls_or_special_characters_do_not_collide(
    spark, datasets, is_large
):
    # Synthetic names that resemble key delimiters and escape sequences, and could collide when concatenated.
    areas = [(None, None, None), (None, "%", None), ("", None, None), ("%", None, None)]
    areas += [("A", "B", "C"), ("A", "B,C", None), ("A", None, "B"), ("A,B", "C", None)]
    mobility_rows = [
        movement(country, "04-01", region, district, every=1)
        for country, region, district in areas
    ]
    data_dir = datasets(
        case_reports=(
            series(None, [1, 2]) + series("%", [1]) + series("A,B", [1, 2, 3])
        )
        * 2,
        response_measures=[(None, "M", None, None), ("", "M", None, None)] * 2,
        mobility_reports=[*mobility_rows * 2, movement("A", "04-01", "", "B", every=1)],
    )
    with simulate_large_input(spark, data_dir, CASES) if is_large else nullcontext():
        places_df = JOBS["build_place_database"](spark, data_dir).drop(
            "place_id", "parent_id"
        )
    assert {row[:3]: row[3:] for row in rows_of(places_df)} == {
        (None, None, None): (2, 2, 1),
        (None, "%", None): (0, 0, 1),
        ("", None, None): (0, 2, 1),
        ("%", None, None): (1, 0, 1),
        ("A", None, None): (0, 0, 0),
        ("A", None, "B"): (0, 0, 2),
        ("A", "B", None): (0, 0, 0),
        ("A", "B", "C"): (0, 0, 1),
        ("A", "B,C", None): (0, 0, 1),
        ("A,B", None, None): (3, 0, 0),
        ("A,B", "C", None): (0, 0, 1),
    }


def test_stuck_mobility_series_scales(assert_scales):
    assert_scales("stuck_mobility_series", MOBILITY, min_span_days=1, min_readings=1)


def test_stuck_mobility_series_finds_constant_runs_in_one_shuffle(spark, datasets):
    daily_values = [
        [5],
        ["NA"],
        [5, "05"],
        [5],
        [5, 6],
        [5, 7],
        [5, 8],
        [5],
        [5],
        [7],
        [7],
        [7],
        [None],
    ]
    rows = [
        movement("A", on("04-01", offset), parks=value)
        for offset, values in enumerate(daily_values)
        for value in values
    ]
    data_dir = datasets(mobility_reports=rows)
    with simulate_large_input(spark, data_dir, MOBILITY):
        stuck_df = JOBS["stuck_mobility_series"](
            spark, data_dir, min_span_days=3, min_readings=3
        )
        assert get_physical_plan(stuck_df).count("Exchange") == 1
        assert rows_of(stuck_df) == [
            ("A", None, None, "parks", 5, on("04-01"), on("04-04"), 3),
            ("A", None, None, "parks", 7, on("04-10"), on("04-12"), 3),
        ]


def test_decompose_mobility_series_scales(assert_scales):
    assert_scales("decompose_mobility_series", MOBILITY)


def test_decompose_mobility_series_shuffles_once(spark, messy_dir):
    with simulate_large_input(spark, messy_dir, MOBILITY):
        assert (
            get_physical_plan(
                JOBS["decompose_mobility_series"](spark, messy_dir)
            ).count("Exchange")
            == 1
        )


def test_answer_questions_from_store_scales(assert_scales):
    assert_scales("answer_questions_from_store", MOBILITY)


def test_compacted_cases_are_read_without_join_until_next_revision(
    spark, datasets, output_dir
):
    revisions = [
        make_revision(i, f"08-14 1{i}:00", "A", "04-01", new_cases)
        for i, new_cases in enumerate([5, 9])
    ]
    initial_dir, updated_dir = (
        datasets(case_reports=series("A", [1, 2]), case_revisions=revisions[:n])
        for n in (1, 2)
    )
    JOBS["upsert_case_revisions"](spark, initial_dir, output_dir)
    with simulate_large_input(spark, initial_dir, CASES):
        compact_stored_cases(spark, output_dir)
    compacted_df = open_store(spark, output_dir)[CASES]
    assert "Join" not in get_physical_plan(compacted_df)
    assert rows_of(compacted_df.select("new_cases")) == [(2,), (5,)]
    JOBS["upsert_case_revisions"](spark, updated_dir, output_dir)
    assert rows_of(open_store(spark, output_dir)[CASES].select("new_cases")) == [
        (2,),
        (9,),
    ]


def test_fill_mobility_gaps_scales(assert_scales):
    assert_scales("fill_mobility_gaps", MOBILITY)


def test_fill_mobility_gaps_shuffles_once(spark, messy_dir):
    with simulate_large_input(spark, messy_dir, MOBILITY):
        assert (
            get_physical_plan(JOBS["fill_mobility_gaps"](spark, messy_dir)).count(
                "Exchange"
            )
            == 1
        )


def test_sliding_means_deduplicate_across_batches_without_stream_state(
    spark, datasets, output_dir
):
    rows = generate_messy_datasets(seed=1)[MOBILITY]
    data_dir = datasets(mobility_reports=rows + rows[::-2])
    with temporary_settings(
        spark, {ROWS_PER_TASK_SETTING: str(len(rows) // (2 * N_TASKS))}
    ):
        assert_matches_sql(
            spark, JOBS["stream_sliding_mobility"], data_dir, output_dir=output_dir
        )
    assert list(Path(output_dir).rglob("_checkpoint/state")) == []


def test_top_areas_per_country_scales(assert_scales):
    assert_scales("top_areas_per_country", MOBILITY)


def test_country_day_panel_scales(assert_scales):
    assert_scales("country_day_panel", MOBILITY)


def test_mobility_monthly_trend_scales(assert_scales):
    assert_scales("mobility_monthly_trend", MOBILITY)


def test_answer_questions_from_work_tables_scales(assert_scales):
    assert_scales("answer_questions_from_work_tables", CASES)


def test_enrich_case_series_scales(assert_scales):
    assert_scales("enrich_case_series", CASES)


def test_mobility_profile_clusters_scales(assert_scales):
    assert_scales("mobility_profile_clusters", MOBILITY)


def test_mobility_coverage_scales(assert_scales):
    assert_scales("mobility_coverage", MOBILITY)


def test_mobility_coverage_shuffles_once(spark, messy_dir):
    with simulate_large_input(spark, messy_dir, MOBILITY):
        assert (
            get_physical_plan(JOBS["mobility_coverage"](spark, messy_dir)).count(
                "Exchange"
            )
            == 1
        )


def test_adjusted_mobility_index_scales(assert_scales):
    assert_scales("adjusted_mobility_index", MOBILITY)


def test_measure_mobility_effects_scales(assert_scales):
    assert_scales("measure_mobility_effects", MOBILITY)


def test_merge_mobility_releases_scales(assert_scales):
    assert_scales("merge_mobility_releases", MOBILITY)


def test_mobility_during_measures_scales(assert_scales):
    assert_scales("mobility_during_measures", MOBILITY)


def test_load_with_missing_counts_scales(assert_scales):
    assert_scales("load_with_missing_counts", MOBILITY)


def test_load_mobility_reports_scales(assert_scales):
    assert_scales("load_mobility_reports", MOBILITY)
