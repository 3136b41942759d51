"""Tests for audits, exports and work tables against hand-computed results. Malformed lines are synthetic."""

import json
from pathlib import Path

from curvewatch.models.curves import repair_cumulative_totals
from curvewatch.plans.cases.lookups import current_case_documents
from curvewatch.plans.cases.quality import cumulative_total_audit
from curvewatch.plans.loading.audits import reconcile_case_stores
from curvewatch.plans.loading.directories import (
    store_latest_totals,
    store_name_directory,
)
from curvewatch.plans.loading.exports import export_country_documents
from curvewatch.plans.measures.impact import rebounds_with_measures
from curvewatch.plans.measures.watchlists import future_dated_measures
from tests.support import movement, on, report, rows_of, series


def document(location: str, date: str, **fields) -> str:
    return json.dumps(
        {"location": location, "date": {"$date": f"{on(date)}T00:00:00Z"}} | fields
    )


def test_keeps_latest_valid_document_with_missing_fields_as_null(spark, datasets):
    lines = [
        (7, document("A", "04-01", new_cases="2.0")),
        (
            3,
            document(
                "A",
                "04-01",
                continent="Asia",
                new_cases=1,
                total_cases=10,
                total_tests=99,
            ),
        ),
        (9, document("A", "04-01", new_cases=3)[:-1]),
        (1, document("A", "04-02", continent="Asia", total_cases=12, Total_Tests=5)),
        (2, document("", "04-02", new_cases=4)),
    ]
    assert rows_of(current_case_documents(spark, datasets(case_documents=lines))) == [
        ("A", on("04-01"), None, 2, None, None),
        ("A", on("04-02"), "Asia", None, 12, None),
    ]


def test_latest_totals_are_inserted_by_position_idempotently(
    spark, datasets, output_dir
):
    reports = [
        report("A", "04-01", total=9),
        report("A", "04-02", total=7),
        report("A", "04-03", total=None),
    ]
    data_dir = datasets(
        case_reports=[*reports, reports[1], report("B", "04-01", total=None)]
    )
    for _ in range(2):
        # The query outputs location, date and total_cases, so none of the columns could resolve by name.
        stored_rows = store_latest_totals(spark, data_dir, output_dir).collect()
        assert [row.asDict() for row in stored_rows] == [
            {"country": "A", "as_of": on("04-02"), "cases": 7}
        ]


def test_name_directory_is_appended_by_column_name_idempotently(
    spark, datasets, output_dir
):
    data_dir = datasets(
        case_reports=series("A", [1, 2]),
        response_measures=[("a ", "M", None, None)],
        mobility_reports=[movement("A", "04-01")] * 3,
    )
    for _ in range(2):
        # Each batch has the column order name, n_rows, source, so none of the columns line up by position.
        stored_rows = rows_of(
            store_name_directory(spark, data_dir, output_dir).select(
                "source", "name", "n_rows"
            )
        )
        assert stored_rows == [
            ("case_reports", "A", 2),
            ("mobility_reports", "A", 3),
            ("response_measures", "a ", 1),
        ]


def test_reconciles_case_reports_with_documents(spark, datasets):
    documents = [
        document("A", "04-01", new_cases=9, total_cases=100),
        document("A", "04-01", new_cases=1, total_cases=100),
        document("A", "04-02", total_cases=100),
        document("A", "04-03", total_cases=100),
        document("A", "04-04", new_cases=4, total_cases=101),
        document("B", "04-01"),
    ]
    data_dir = datasets(
        case_reports=series("A", [1, float("nan"), 0, 4, 5]) * 2,
        case_documents=enumerate(documents),
    )
    assert rows_of(reconcile_case_stores(spark, data_dir)) == [
        ("A", 2, 2, 1, 0),
        ("B", 0, 0, 0, 1),
    ]


def test_country_export_sorts_nested_rows_and_is_idempotent(
    spark, datasets, output_dir
):
    data_dir = datasets(
        case_reports=series("A", [1, None], tests="5.0")[::-1] * 2,
        response_measures=[("A", "M", "2020-04-01", "NA")] * 2
        + [("A", "M", "soon", ""), ("a", "M", "soon", "")],
        mobility_reports=[
            movement("A", "04-01", every=-3),
            *[movement(name, "04-01", "North") for name in "AZ"],
        ],
    )
    cases = [(on("04-01"), "Europe", 1, 100, 5), (on("04-02"), "Europe", None, 100, 5)]
    bad_start = ("M", None, None, "bad_start")
    open_ended = ("M", on("04-01"), None, "open")
    for _ in range(2):
        assert sorted(
            export_country_documents(spark, data_dir, output_dir).collect()
        ) == [
            (
                "A",
                cases,
                [bad_start, open_ended, open_ended],
                [(on("04-01"), *[-3] * 6)],
            ),
            ("a", [], [bad_start], []),
        ]
    lines = [
        line
        for file in Path(output_dir).glob("*/commit=000000002-*/part-*")
        for line in file.open()
    ]
    assert sorted(json.loads(line)["country"] for line in lines) == ["A", "a"]


def test_future_dated_measures(spark, datasets):
    start_dates = ["2202-03-01", "2020-03-01", "2202-02-30", "01/03/2202", None]
    data_dir = datasets(
        response_measures=[
            ("A", "M", start, "soon") for start in start_dates + start_dates[:1]
        ]
    )
    assert (
        rows_of(future_dated_measures(spark, data_dir))
        == [("A", "M", on("2202-03-01"), "soon")] * 2
    )


def test_detects_and_repairs_decreasing_cumulative_totals(spark, datasets):
    counts_by_date = {
        "04-01": (1, 1),
        "04-02": (4, 5),
        "04-03": (-2, 3),
        "04-04": (1, 12),
        "04-05": (None, 9),
        "04-07": (0, 6),
    }
    reports = [
        report("A", date, *counts) for date, counts in counts_by_date.items()
    ] + [report("A", "04-08", 3, None)]
    data_dir = datasets(case_reports=reports + reports[:2])
    assert rows_of(cumulative_total_audit(spark, data_dir)) == [
        ("A", on("04-03"), -2, -2, True, False),
        ("A", on("04-04"), 1, 9, False, True),
        ("A", on("04-05"), None, -3, True, False),
    ]
    assert [row[3] for row in rows_of(repair_cumulative_totals(spark, data_dir))] == [
        1,
        4,
        4,
        9,
        9,
        9,
    ]


def test_rebound_lists_measures_active_on_last_zero_case_day(spark, datasets):
    periods = {
        "ends that day": ("2020-04-01", "2020-04-14"),
        "Open": ("2020-04-14", "NA"),
        "ended": ("2020-04-01", "2020-04-13"),
        "later": ("2020-04-15", ""),
        "unreadable": ("2020-04-01", "soon"),
    }
    second_day_cases = {"A": 21, "B": 21, "C": 20}
    data_dir = datasets(
        case_reports=[
            row
            for name, n in second_day_cases.items()
            for row in series(name, [0] * 14 + [30, n])
        ],
        response_measures=[("A", code, *period) for code, period in periods.items()]
        * 2,
    )
    assert rows_of(rebounds_with_measures(spark, data_dir)) == [
        ("A", on("04-14"), 14, 51, ["Open", "ends that day"]),
        ("B", on("04-14"), 14, 51, []),
    ]
