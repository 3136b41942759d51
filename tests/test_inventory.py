"""Tests that input corrections propagate to every stored result, even when the file size is unchanged."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curvewatch.plans.loading.inventory import take_file_inventory
from curvewatch.plans.loading.updates import (
    merge_mobility_releases,
    upsert_case_revisions,
)
from curvewatch.plans.questions import read_answer, run_all_questions
from curvewatch.plans.stored_questions import answer_questions_from_store
from curvewatch.session import temporary_settings
from curvewatch.sources.inventory import fingerprint
from curvewatch.sources.readers import (
    VERIFY_SETTING,
    dataset_fingerprint,
    read_added_rows,
)
from curvewatch.sources.schemas import CASE_REPORTS
from curvewatch.sources.stored import TransactionalTable
from tests.support import (
    DATASETS,
    to_arrow_table,
    movement,
    on,
    report,
    make_revision,
    rows_of,
)


@pytest.fixture
def put(tmp_path):
    """Return a function that writes one dataset file and asserts that an overwrite preserves the file size."""
    for name in DATASETS:
        (tmp_path / f"{name}.parquet").mkdir()

    def write_file(name, *rows, file="feed=1/part.parquet", keep_time=False) -> Path:
        path = tmp_path / f"{name}.parquet" / file
        path.parent.mkdir(exist_ok=True)
        previous_stat = path.stat() if path.exists() else None
        pq.write_table(to_arrow_table(name, rows), path, compression="none")
        assert previous_stat is None or previous_stat.st_size == path.stat().st_size
        if keep_time:
            os.utime(path, ns=(previous_stat.st_atime_ns, previous_stat.st_mtime_ns))
        return path

    return write_file


def test_fingerprint_detects_duplicates_and_null_positions_but_ignores_row_order(spark):
    def hash_rows(values: str) -> str:
        return fingerprint(
            spark.sql(
                f"SELECT int(a) AS a, int(b) AS b FROM VALUES {values} AS rows(a, b)"
            )
        )

    assert hash_rows("(1, 2), (3, 4)") == hash_rows("(3, 4), (1, 2)")
    assert (
        len(
            {
                hash_rows("(1, NULL)"),
                hash_rows("(NULL, 1)"),
                hash_rows("(1, 2), (1, 2)"),
                hash_rows("(3, 4), (3, 4)"),
            }
        )
        == 4
    )


def test_overwrite_with_same_mtime_is_detected_only_with_verification(
    spark, tmp_path, put
):
    def get_fingerprints() -> tuple[str, str]:
        with temporary_settings(spark, {VERIFY_SETTING: "true"}):
            verified_fingerprint = dataset_fingerprint(
                spark, str(tmp_path), CASE_REPORTS
            )
        return (
            dataset_fingerprint(spark, str(tmp_path), CASE_REPORTS),
            verified_fingerprint,
        )

    put("case_reports", report("A", "04-01", 1))
    initial_fingerprints = get_fingerprints()
    put("case_reports", report("A", "04-01", 2), keep_time=True)
    (tmp_path / "case_reports.parquet/_SUCCESS").write_text("no data")
    assert [
        before == after
        for before, after in zip(initial_fingerprints, get_fingerprints())
    ] == [True, False]


def test_fingerprint_detects_overwritten_catalog_table_file(spark, put):
    spark.sql("CREATE DATABASE corrected")
    spark.catalog.createTable(
        "corrected.case_reports",
        str(put("case_reports", report("A", "04-01", 1)).parent),
    )
    initial_fingerprint = dataset_fingerprint(spark, "catalog:corrected", CASE_REPORTS)
    put("case_reports", report("A", "04-01", 2))
    assert (
        dataset_fingerprint(spark, "catalog:corrected", CASE_REPORTS)
        != initial_fingerprint
    )


def test_corrected_reports_and_revisions_propagate_to_case_table(
    spark, tmp_path, put, output_dir
):
    for total in (111, 222, 111):
        put("case_reports", report("A", "04-01", total=total))
        put(
            "case_revisions", make_revision(1, "08-14 10:00", "B", "04-01", total=total)
        )
        current_df = upsert_case_revisions(spark, str(tmp_path), output_dir)
        assert rows_of(current_df.select("location", "total_cases")) == [
            ("A", total),
            ("B", total),
        ]


def test_corrected_reports_and_duplicate_lines_propagate_to_mobility_table(
    spark, tmp_path, put, output_dir
):
    for country, value, expected in [
        ("A", 1, {"A": 1}),
        ("B", 2, {"A": 1, "B": 2}),
        ("B", 3, {"A": 1, "B": 3}),
    ]:
        put("mobility_reports", movement("Z", "08-10", every=value))
        put(
            "mobility_lines",
            *[(n, on("08-17"), f"{country},,,2020-08-10,,,{value},,,") for n in (1, 2)],
        )
        current_df = merge_mobility_releases(spark, str(tmp_path), output_dir)
        assert rows_of(current_df.select("country_region", "parks")) == [
            *expected.items(),
            ("Z", value),
        ]


def test_merges_release_parts_from_different_directories(spark, datasets, output_dir):
    for value in (1, 2):
        part_dir = datasets(
            mobility_lines=[(value, on("08-17"), f"A,,,2020-08-10,,,{value},,,")]
        )
        current_df = merge_mobility_releases(spark, part_dir, output_dir)
    assert rows_of(current_df.select("parks")) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "name", "table", "row"),
    [
        (upsert_case_revisions, "case_reports", "current_cases", report),
        (merge_mobility_releases, "mobility_reports", "current_mobility", movement),
    ],
)
def test_new_file_loads_incrementally_without_rewriting_base(
    spark, tmp_path, put, output_dir, job, name, table, row
):
    def ingest_file(file: str, mtime: int, *days: str) -> tuple[list[int], list[str]]:
        os.utime(put(name, *[row("A", day) for day in days], file=file), (mtime, mtime))
        stored_rows = rows_of(job(spark, str(tmp_path), output_dir).select("date"))
        return [date.day for [date] in stored_rows], TransactionalTable(
            spark, f"{output_dir}/{table}"
        ).live_folders()

    _, [base_folder] = ingest_file("first", 2_000, "04-01", "04-02")
    initial_fingerprint = dataset_fingerprint(spark, str(tmp_path), DATASETS[name])
    days, folders = ingest_file("second", 3_000, "04-02", "04-03")
    assert days == [1, 2, 3] and folders[:-1] == [base_folder]
    assert (
        read_added_rows(
            spark, str(tmp_path), DATASETS[name], initial_fingerprint
        ).count()
        == 2
    )
    days, folders = ingest_file("backdated", 1_000, "04-04")
    assert days == [1, 2, 3, 4] and base_folder not in folders


@pytest.mark.parametrize("job", [run_all_questions, answer_questions_from_store])
def test_renamed_location_propagates_to_answers(spark, tmp_path, put, output_dir, job):
    for location in "XY":
        put("case_reports", report(location, "04-01", continent="Asia"))
        job(spark, str(tmp_path), output_dir)
        assert rows_of(
            read_answer(spark, output_dir, "q01_locations_in_continent")
        ) == [(location,)]


def test_incremental_read_includes_only_new_csv_files(spark, tmp_path):
    (tmp_path / "case_reports.csv").mkdir()
    for mtime, location in enumerate("AB", 1_000):
        previous_fingerprint = dataset_fingerprint(spark, str(tmp_path), CASE_REPORTS)
        file = tmp_path / "case_reports.csv" / location
        file.write_text(
            f"{','.join(CASE_REPORTS.schema.names)}\n{location},Europe,2020-04-01,0,100,"
        )
        os.utime(file, (mtime, mtime))
    assert rows_of(
        read_added_rows(spark, str(tmp_path), CASE_REPORTS, previous_fingerprint)
    ) == [report("B", "04-01")]


def test_inventory_reports_change_status_per_file(spark, tmp_path, put, output_dir):
    def get_statuses(**options) -> dict[str, tuple]:
        inventory = take_file_inventory(
            spark, str(tmp_path), output_dir, ["case_reports"], **options
        ).collect()
        return {
            row.file.removeprefix("case_reports.parquet/"): (row.status, row.n_rows)
            for row in inventory
        }

    rows = [report("A", "04-01", 1), report("B", "04-01", 2)]
    paths = {
        name: put("case_reports", *rows, file=name)
        for name in ("kept", "fixed", "sorted", "gone", "forged")
    }
    assert get_statuses() == dict.fromkeys(paths, ("added", 2))

    paths["gone"].unlink()
    put("case_reports", rows[0], report("B", "04-01", 3), file="fixed")
    put("case_reports", rows[0], report("B", "04-01", 3), file="forged", keep_time=True)
    put("case_reports", *rows[::-1], file="sorted")
    put("case_reports", file="new")
    assert get_statuses() == {
        "kept": ("unchanged", 2),
        "fixed": ("replaced", 2),
        "sorted": ("rewritten", 2),
        "gone": ("removed", 2),
        "forged": ("unchanged", 2),
        "new": ("added", 0),
    }
    assert [
        name
        for name, (status, _) in get_statuses(verify=True).items()
        if status != "unchanged"
    ] == ["forged"]


def test_inventory_does_not_reread_unchanged_files(spark, tmp_path, put, output_dir):
    old_file = put("case_reports", report("A", "04-01"), file="old")
    os.utime(old_file, (1_000, 1_000))
    take_file_inventory(spark, str(tmp_path), output_dir, ["case_reports"])
    take_file_inventory(spark, str(tmp_path), output_dir, ["case_revisions"])
    # Corrupt the old file while preserving its size and mtime, so any attempt to reread it fails.
    old_file.write_bytes(bytes(old_file.stat().st_size))
    os.utime(old_file, (1_000, 1_000))
    put("case_reports", report("B", "04-01"), file="new")
    inventory_df = take_file_inventory(
        spark, str(tmp_path), output_dir, ["case_reports"]
    )
    assert rows_of(inventory_df.select("status", "n_rows")) == [
        ("added", 1),
        ("unchanged", 1),
    ]
