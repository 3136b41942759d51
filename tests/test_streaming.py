"""Tests for streaming jobs with late data, duplicate deliveries and restarts."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from curvewatch.jobs import all_jobs
from curvewatch.sources.schemas import CASE_REPORTS
from curvewatch.sources.stored import MergeOnReadTable, TransactionalTable
from curvewatch.streaming import cases, mobility, revisions
from curvewatch.streaming.history import DatePartitionedHistory
from curvewatch.streaming.inputs import stream_dataset
from tests.support import (
    to_arrow_table,
    at,
    publish_dataset_file,
    movement,
    on,
    report,
    make_revision,
    rows_of,
    series,
)

STREAMING_JOBS = [
    job
    for job in all_jobs().values()
    if job.__module__.startswith("curvewatch.streaming")
]


@pytest.fixture
def after(spark, tmp_path, output_dir):
    """Return a function that publishes new input rows, resumes a job and collects its result."""

    def run(job, **rows_by_dataset):
        for name, rows in rows_by_dataset.items():
            publish_dataset_file(tmp_path, name, rows)
        return rows_of(job(spark, str(tmp_path), output_dir))

    return run


def test_streams_catalog_table_in_place(spark, output_dir):
    spark.sql("CREATE DATABASE arrivals")
    for new_cases, expected in [([5], (1, 5)), ([5, 2], (2, 7))]:
        reports_df = spark.createDataFrame(
            to_arrow_table("case_reports", series("A", new_cases))
        )
        reports_df.write.saveAsTable("arrivals.case_reports", mode="append")
        assert (
            rows_of(cases.stream_monthly_cases(spark, "catalog:arrivals", output_dir))[
                0
            ][3:]
            == expected
        )
    assert not list(Path(output_dir).rglob("split"))


def test_streams_csv_directory_in_place(spark, tmp_path, output_dir):
    (tmp_path / "case_reports.csv").mkdir()
    csv_text = "date,location,continent,new_cases,total_cases,total_tests\n2020-04-01,A,Asia,3.0,3,NA\n"
    (tmp_path / "case_reports.csv" / "first.csv").write_text(csv_text)
    assert rows_of(cases.stream_monthly_cases(spark, str(tmp_path), output_dir)) == [
        ("Asia", 2020, 4, 1, 3)
    ]
    assert not list(Path(output_dir).rglob("split"))


def test_batch_prunes_history_partitions_of_other_months(after, output_dir):
    job = revisions.stream_revised_daily_cases
    after(
        job,
        case_revisions=[
            make_revision(n, "08-14 10:00", "A", date, 5)
            for n, date in enumerate(["03-01", "04-01"])
        ],
    )
    # Corrupt the March history partition so that any attempt to read it fails.
    [march_file] = Path(output_dir).rglob("month=2020-03-01/*.parquet")
    march_file.write_text("unreadable")
    daily_totals = after(
        job, case_revisions=[make_revision(3, "08-15 10:00", "A", "04-01", 9)]
    )
    assert daily_totals == [
        ("Europe", on("03-01"), 1, 5),
        ("Europe", on("04-01"), 1, 9),
    ]


def test_sliding_means_count_each_distinct_row_once(after):
    def job(*args):
        return mobility.stream_sliding_mobility(*args, category="parks", days=2)

    first_batch = [
        movement("A", "04-02", None, parks=3),
        movement("A", "04-02", "", parks=3),
    ]
    after(job, mobility_reports=first_batch * 2)
    means = after(
        job,
        mobility_reports=[
            *first_batch,
            movement("A", "04-03", parks=9),
            movement("A", "04-03", parks="NA"),
        ],
    )
    assert means == [
        ("A", on("04-01"), 2, 3.0),
        ("A", on("04-02"), 3, 5.0),
        ("A", on("04-03"), 1, 9.0),
    ]


def test_batch_is_scanned_twice_unless_much_larger_than_previous_batch(
    spark, output_dir
):
    history = DatePartitionedHistory(spark, output_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def count_new_rows_and_scans(batch_id, start, end):
        batch_df = spark.range(start, end, numPartitions=2).withColumn(
            "date", lit(on("04-01"))
        )
        rows_read.value = 0
        n_new = history.add_unseen(
            batch_df.mapInArrow(count_rows_read, batch_df.schema), ["id"], batch_id
        ).count()
        return n_new, rows_read.value / (end - start)

    assert count_new_rows_and_scans(0, 0, 100) == (100, 2)
    assert count_new_rows_and_scans(1, 50, 200) == (100, 2)
    assert count_new_rows_and_scans(2, 0, 2_000) == (1_800, 3)


def test_history_deduplicates_null_keys_across_empty_batch(spark, output_dir):
    history = DatePartitionedHistory(spark, output_dir)

    def deduplicate_batch(batch_id, rows):
        return rows_of(
            history.add_unseen(
                spark.createDataFrame(rows, "name string, date date"),
                ["name"],
                batch_id,
            )
        )

    edge_case_rows = [(None, None), (None, on("04-01")), ("", on("04-01")), ("A", None)]
    assert deduplicate_batch(0, edge_case_rows * 2) == edge_case_rows
    assert deduplicate_batch(1, []) == []
    assert deduplicate_batch(2, [*edge_case_rows, ("A", on("04-01"))]) == [
        ("A", on("04-01"))
    ]
    assert deduplicate_batch(3, [*edge_case_rows, ("B", None)] * 2) == [("B", None)]


def test_deduplicates_reports_across_runs(after):
    first_batch = series("A", [5, None])
    assert after(cases.stream_monthly_cases, case_reports=first_batch) == [
        ("Europe", 2020, 4, 2, 5)
    ]
    second_batch = first_batch + [report("A", "01-01", 2), report("B", "04-01", -1)]
    monthly_totals = after(cases.stream_monthly_cases, case_reports=second_batch)
    assert monthly_totals == [("Europe", 2020, 1, 1, 2), ("Europe", 2020, 4, 3, 4)]


def test_late_report_moves_threshold_crossing_date_earlier(after):
    job = cases.stream_threshold_alerts
    assert after(job, case_reports=[report("A", "06-01", total=19_000)]) == []
    after(
        job,
        case_reports=[
            report("A", "05-01", total=25_000),
            report("A", "07-01", total=None),
        ],
    )
    alerts = after(job, case_reports=[report("A", "04-01", total=20_001)])
    assert alerts == [("A", on("04-01"), 20_001, on("06-01"), 19_000)]


def test_late_report_retracts_second_wave_alert(after):
    curve = [0] * 7 + [...] + [0] * 7 + [51]
    alerts = [(name, on("04-01"), on("04-15"), 14, 51) for name in "AB"]
    assert (
        after(
            cases.stream_second_waves,
            case_reports=series("A", curve) + series("B", curve),
        )
        == alerts
    )
    assert (
        after(cases.stream_second_waves, case_reports=[report("A", "04-08", 1)])
        == alerts[1:]
    )


def test_join_matches_regardless_of_arrival_order(after):
    job = mobility.stream_mobility_above_threshold
    mobility_rows = [movement("A", date, every=-5) for date in ("04-01", "04-02")]
    reports = series("A", [1, 1], total=20_001)
    assert (
        after(job, mobility_reports=mobility_rows[:1], case_reports=reports[1:]) == []
    )
    matches = after(job, mobility_reports=mobility_rows, case_reports=reports)
    assert matches == [
        ("A", on(date), 20_001, -5, -5, -5) for date in ("04-01", "04-02")
    ]


def test_join_uses_adaptive_execution_to_handle_skew(after, monkeypatch):
    original_apply = MergeOnReadTable.apply
    aqe_settings = []

    def spy_apply(table, changes_df, batch_id):
        aqe_settings.append(
            changes_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        original_apply(table, changes_df, batch_id)

    monkeypatch.setattr(MergeOnReadTable, "apply", spy_apply)
    after(
        mobility.stream_mobility_above_threshold, mobility_reports=[], case_reports=[]
    )
    assert aqe_settings == ["true", "true"]


def test_daily_cases_exclude_superseded_and_withdrawn_revisions(after):
    job = revisions.stream_revised_daily_cases
    first_batch = [
        make_revision(1, "08-14 10:00", "A", "04-01", 5),
        make_revision(2, "08-14 10:00", "B", "04-02", 6),
    ]
    assert after(job, case_revisions=first_batch) == [
        ("Europe", on("04-01"), 1, 5),
        ("Europe", on("04-02"), 1, 6),
    ]
    second_batch = [
        make_revision(3, "08-14 10:00", "A", "04-01", None, continent="Asia"),
        make_revision(0, "08-15 10:00", "B", "04-02", withdrawn=True),
    ]
    assert (
        after(job, case_revisions=second_batch)
        == after(job, case_revisions=first_batch)
        == [("Asia", on("04-01"), 1, None)]
    )


def test_each_revision_is_routed_once(spark, after, output_dir):
    rows = [
        make_revision(1, "08-14 23:59:59", "A", "08-07"),
        make_revision(2, "08-14 23:00", "A", "08-06", withdrawn=True),
    ]
    after(revisions.stream_late_revisions, case_revisions=rows)
    assert after(revisions.stream_late_revisions, case_revisions=rows) == [
        (at("08-14 23:00"), 1, 1)
    ]
    routed_df = TransactionalTable(spark, f"{output_dir}/live_routed_revisions").read()
    assert rows_of(routed_df.select("revision_id", "route")) == [
        (1, "timely"),
        (2, "late"),
    ]


def test_late_revision_merges_two_sessions(after):
    job = revisions.stream_revision_sessions
    first_batch = [
        make_revision(n, f"08-14 {time}", "A", "04-02")
        for n, time in enumerate(["10:00", "11:00", "11:30:01"])
    ]
    assert len(after(job, case_revisions=first_batch)) == 3
    assert after(
        job,
        case_revisions=[make_revision(9, "08-14 10:30", "A", "04-01", withdrawn=True)],
    ) == [
        ("A", at("08-14 10:00"), at("08-14 11:00"), 3, 1, on("04-01")),
        ("A", at("08-14 11:30:01"), at("08-14 11:30:01"), 1, 0, on("04-02")),
    ]


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path, output_dir
):
    original_conf = spark.conf.getAll
    publish_dataset_file(tmp_path, "case_reports", series("A", [1]))
    live = cases.live_monthly_cases(
        stream_dataset(spark, str(tmp_path), CASE_REPORTS, output_dir), output_dir
    )
    query = live.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows_of(live.read()) == [("Europe", 2020, 4, 1, 1)]
        publish_dataset_file(tmp_path, "case_reports", series("A", [1, 2]))
        query.processAllAvailable()
        assert rows_of(live.read()) == [("Europe", 2020, 4, 2, 3)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
