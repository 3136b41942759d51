"""Test the persisted output of the load and export jobs. Malformed records are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from curvewatch.plans.cases import trends
from curvewatch.plans.loading import datasets as loaders
from curvewatch.plans.loading import updates
from curvewatch.plans.mobility.trends import mobility_monthly_trend
from curvewatch.session import temporary_settings
from curvewatch.sources.quarantine import TableWithQuarantine
from tests.messy_data import generate_messy_datasets
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    publish_dataset_file,
    movement,
    on,
    report,
    make_revision,
    rows_of,
    write_datasets,
)


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("messy"), **generate_messy_datasets(seed=3)
    )


@pytest.fixture
def raw(spark):
    return lambda dataset, *rows: spark.createDataFrame(to_arrow_table(dataset, rows))


def test_quarantined_measures_preserve_raw_values(spark, datasets, output_dir):
    dates = [
        ("2020-04-01", "NA"),
        ("2020-04-01", "2020-04-01"),
        ("soon", "NA"),
        ("2020-04-02", "2020-04-01"),
    ]
    loaders.load_response_measures(
        spark,
        datasets(response_measures=[("A", "M", *pair) for pair in dates]),
        output_dir,
    )
    table = TableWithQuarantine(spark, f"{output_dir}/measures")
    assert rows_of(table.accepted()) == [
        ("A", "M", on("04-01"), None, "open"),
        ("A", "M", on("04-01"), on("04-01"), "closed"),
    ]
    assert rows_of(table.quarantine().select("status", "raw.*")) == [
        ("bad_start", *dates[2]),
        ("inverted", *dates[3]),
    ]


def test_loads_documents_from_directory(spark, tmp_path, output_dir):
    def make_document(new_cases):
        fields = {
            "location": "A",
            "continent": "Asia",
            "date": {"$date": "2020-04-30T23:00:00-01:00"},
        }
        return json.dumps(fields | {"new_cases": new_cases})

    documents_dir = tmp_path / "case_documents.json"
    documents_dir.mkdir()
    (documents_dir / "1.jsonl").write_text(f"{make_document(1)}\n{{cut\n")
    (documents_dir / "2.jsonl").write_text(make_document("7.0"))
    loaded_df = loaders.load_case_documents(spark, str(tmp_path), output_dir)
    loaded_rows = rows_of(loaded_df.select("line_id", "status", "new_cases"))
    assert loaded_rows == [(1, "ok", 1), (2, "malformed", None), (3, "ok", 7)]
    assert rows_of(
        TableWithQuarantine(spark, f"{output_dir}/case_documents")
        .quarantine()
        .select("raw.body")
    ) == [("{cut",)]

    trends.monthly_cases_from_documents(spark, str(tmp_path), output_dir)
    [part_file] = Path(output_dir).glob("monthly_case_documents/commit=*/part-*")
    assert json.loads(part_file.read_text()) == {
        "_id": {"continent": "Asia", "year": 2020, "month": 5},
        "new_cases": 7,
    }


def test_loads_releases_from_directory(spark, tmp_path, output_dir):
    releases_dir = tmp_path / "mobility_lines.csv"
    releases_dir.mkdir()
    (releases_dir / "release-2020-08-17.csv").write_text(
        'country_region,date\n"A, B",,x,2020-08-10,1,2,,4.5,5,6\n'
    )
    (releases_dir / "release-2020-08-24.csv").write_text(",,,2020-08-10,1,2,3,4,5,6\n")
    assert rows_of(loaders.load_mobility_csv(spark, str(tmp_path), output_dir)) == [
        (2, on("08-17"), "ok", "A, B", None, "x", on("08-10"), 1, 2, None, None, 5, 6),
        (3, on("08-24"), "no_country", *[None] * 10),
    ]


def test_csv_record_requires_exactly_ten_fields(spark, datasets):
    csv_lines = [
        f"{country},,,2020-08-10{',1' * n_values}"
        for country in ("A", '"A"')
        for n_values in (5, 6, 7)
    ]
    data_dir = datasets(
        mobility_lines=[
            (line_id, on("08-17"), line) for line_id, line in enumerate(csv_lines)
        ]
    )
    assert [row[2] for row in rows_of(loaders.load_mobility_csv(spark, data_dir))] == [
        "malformed",
        "ok",
        "malformed",
    ] * 2


def test_monthly_export_is_sorted_by_position_across_part_files(
    spark, messy_dir, output_dir
):
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        assert_matches_sql(
            spark, mobility_monthly_trend, messy_dir, output_dir=output_dir
        )
    part_files = sorted(Path(output_dir).glob("mobility_monthly_trend/commit=*/part-*"))
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(part_files) > 10 and positions == list(range(1, len(positions) + 1))


def test_stale_revision_does_not_overwrite_updates_or_undo_deletes(
    spark, raw, output_dir
):
    cases = updates.RevisedCases(spark, output_dir)
    cases.load(
        raw(
            "case_reports",
            *[
                report(location, "04-01", 1)
                for location in ("kept", "replaced", "withdrawn")
            ],
        )
    )
    newer_df = raw(
        "case_revisions",
        make_revision(1, "08-20 10:00", "replaced", "04-01", None),
        make_revision(2, "08-20 10:00", "withdrawn", "04-01", withdrawn=True),
        make_revision(3, "08-20 10:00", "added", "08-19", 4),
    )
    older_df = raw(
        "case_revisions",
        make_revision(8, "08-15 10:00", "replaced", "04-01", 9),
        make_revision(9, "08-15 10:00", "withdrawn", "04-01"),
    )
    steps = [
        lambda: cases.apply(newer_df),
        cases.table.compact,
        lambda: cases.apply(older_df),
        lambda: cases.apply(newer_df),
    ]
    for step in steps:
        step()
        current_df = cases.read().select("location", "new_cases", "revision_id")
        assert rows_of(current_df) == [
            ("added", 4, 3),
            ("kept", 1, None),
            ("replaced", None, 1),
        ]


def test_revisions_can_be_applied_before_base_load(spark, raw, output_dir):
    cases = updates.RevisedCases(spark, output_dir)
    cases.apply(raw("case_revisions", make_revision(1, "08-20 10:00", "A", "04-01", 9)))
    cases.load(raw("case_reports", report("A", "04-01", 1)))
    assert rows_of(cases.read().select("new_cases")) == [(9,)]


def test_upsert_loads_new_base_rows_and_preserves_revisions(
    spark, tmp_path, output_dir
):
    publish_dataset_file(
        tmp_path,
        "case_revisions",
        [
            make_revision(n, "08-20 10:00", location, "04-01", 9)
            for n, location in enumerate("AB")
        ],
    )
    for locations, expected in [
        ("A", [("A", 9), ("B", 9)]),
        ("BC", [("A", 9), ("B", 9), ("C", 1)]),
    ]:
        publish_dataset_file(
            tmp_path,
            "case_reports",
            [report(location, "04-01", 1) for location in locations],
        )
        current_df = updates.upsert_case_revisions(spark, str(tmp_path), output_dir)
        assert rows_of(current_df.select("location", "new_cases")) == expected


def test_merge_loads_new_base_rows_and_preserves_releases(spark, tmp_path, output_dir):
    lines = [
        (n, on("08-17"), f"{country},,,2020-08-10,,,9,,,")
        for n, country in enumerate("AB")
    ]
    publish_dataset_file(tmp_path, "mobility_lines", lines)
    for countries, expected in [
        ("A", [("A", 9), ("B", 9)]),
        ("BC", [("A", 9), ("B", 9), ("C", 1)]),
    ]:
        publish_dataset_file(
            tmp_path,
            "mobility_reports",
            [movement(country, "08-10", every=1) for country in countries],
        )
        current_df = updates.merge_mobility_releases(spark, str(tmp_path), output_dir)
        assert rows_of(current_df.select("country_region", "parks")) == expected


def test_latest_release_takes_precedence_regardless_of_merge_order(
    spark, raw, output_dir
):
    mobility = updates.ReleasedMobility(spark, output_dir)
    area_days = [("08-10", ""), ("08-10", "North"), ("08-01", None)]
    base_rows = [movement("A", date, region, every=1) for date, region in area_days]
    mobility.load(raw("mobility_reports", *base_rows))
    newer_df = raw(
        "mobility_lines",
        *[
            (n, on("08-24"), f"A,,,2020-08-10,{v},,,,,")
            for n, v in enumerate(["", 3, 3])
        ],
    )
    csv_lines = ["A,,,2020-08-10,2,2,2,2,2,2", "A,North,,2020-08-10,2"]
    older_df = raw(
        "mobility_lines",
        *[(n, on("08-17"), line) for n, line in enumerate(csv_lines, 9)],
    )
    for release_df in (newer_df, older_df, newer_df):
        mobility.merge(release_df)
    assert rows_of(
        mobility.read().select(
            "sub_region_1", "date", "retail_and_recreation", "release_date"
        )
    ) == [
        (None, on("08-01"), 1, None),
        (None, on("08-10"), None, on("08-24")),
        (None, on("08-10"), 3, on("08-24")),
        ("North", on("08-10"), 1, None),
    ]
