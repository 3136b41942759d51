"""Test the physical plan properties that determine job scalability."""

import inspect
import re

import pytest

from curvewatch.jobs import all_jobs
from curvewatch.session import temporary_settings
from tests.support import assert_matches_sql, report, make_revision

JOBS = all_jobs()
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("curvewatch.plans")
    and "output_dir" not in inspect.signature(job).parameters
]
# Each of these jobs broadcasts one table whose size is bounded by the date range.
CALENDAR_BROADCAST_JOBS = {
    "daily_cases_in_peak",
    "daily_cases_in_envelope",
    "mobility_after_threshold",
    "case_rollup_report",
    "cases_per_capita",
}
# Each of these jobs broadcasts its keys after a size check, or falls back to a bounded-size Bloom filter.
SIZE_CHECKED_BROADCAST_JOBS = {"superseded_case_reports", "superseded_mobility_rows"}
# Simulate planning for large inputs, where no table is small enough to be broadcast automatically.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        with temporary_settings(spark, LARGE_SCALE_SETTINGS):
            JOBS[job_name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_avoids_cross_joins_row_udfs_and_unexpected_broadcasts(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert plan.count("BroadcastExchange") == (
        name in CALENDAR_BROADCAST_JOBS | SIZE_CHECKED_BROADCAST_JOBS
    )


def test_mobility_coverage_avoids_sort(plan_of):
    assert "Sort" not in plan_of("mobility_coverage")


def test_case_rollup_avoids_shuffle_join(plan_of):
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", plan_of("case_rollup_report")
    )


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("locations_in_continent", ["EqualTo(continent,Asia)"]),
        (
            "locations_above_on_date",
            ["EqualTo(date,2020-04-01)", "GreaterThan(total_cases,10)"],
        ),
        (
            "daily_cases_in_range",
            ["GreaterThanOrEqual(date,2020-07-27)", "In(continent"],
        ),
        (
            "peak_measure_periods",
            ["EqualTo(response_measure,MasksMandatory)", "EqualTo(continent,Europe)"],
        ),
        ("flattened_curves", ["GreaterThanOrEqual(total_cases,50)"]),
        ("top_mobility_change", ["Or(IsNull(sub_region_1),EqualTo(sub_region_1,))"]),
        (
            "mobility_after_threshold",
            ["EqualTo(country_region,Indonesia)", "EqualTo(location,Indonesia)"],
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, filters):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", plan_of(name))
    )
    assert [predicate for predicate in filters if predicate not in pushed_filters] == []


@pytest.mark.parametrize(
    ("name", "columns", "n_shuffles"),
    [
        ("locations_in_continent", 2, 1),
        ("flattened_curves", 4, 1),
        ("second_waves", 4, 1),
        ("rolling_weekly_cases", 3, 1),
        ("positivity_between_test_reports", 4, 1),
        ("case_growth_rates", 3, 1),
        ("reproduction_numbers", 3, 1),
        ("date_coverage", 2, 2),
        ("case_spikes", 3, 1),
        ("fill_mobility_gaps", 10, 3),
        ("decompose_mobility_series", 10, 3),
        ("top_mobility_change", 10, 3),
    ],
)
def test_plan_has_single_column_pruned_scan_and_expected_shuffles(
    plan_of, name, columns, n_shuffles
):
    plan = plan_of(name)
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)] == [
        columns
    ]
    assert plan.count("Exchange") == n_shuffles


def test_name_normalization_udf_runs_once_per_distinct_name(plan_of):
    udf_input_nodes = re.findall(
        r"ArrowEvalPython.*\n\W+(\w+)", plan_of("country_name_audit")
    )
    assert udf_input_nodes == ["SortMergeJoin", "HashAggregate"]


def test_json_document_is_parsed_once(plan_of):
    assert plan_of("current_case_documents").count("from_json(") == 1


@pytest.mark.parametrize("name", ["measures_in_continent", "changed_case_counts"])
def test_row_preserving_joins_allow_aqe_skew_optimization(
    spark, datasets, capsys, name
):
    input_dir = datasets(
        case_reports=[report(country, "04-01") for country in "ABCDEFGH"],
        response_measures=[("A", f"M{index}", None, None) for index in range(20_000)],
        case_revisions=[
            make_revision(index, "08-14 10:00", "A", "04-01", index)
            for index in range(20_000)
        ],
    )
    skew_settings = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, LARGE_SCALE_SETTINGS | skew_settings):
        result_df = JOBS[name](spark, input_dir)
        assert len(result_df.collect()) >= 19_999
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_partitioned_ranking_of_tied_rates_matches_sql(spark, sample_dir):
    assert_matches_sql(
        spark, JOBS["cases_per_capita"], sample_dir, locations_per_task=4
    )
