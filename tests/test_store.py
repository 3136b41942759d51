"""Test the jobs that compute answers from stored tables and work tables, and the place database build."""

from pathlib import Path

from curvewatch import cli
from curvewatch.plans.cases.waves import enrich_case_series
from curvewatch.plans.loading.datasets import load_mobility_reports
from curvewatch.plans.loading.exports import build_place_database
from curvewatch.plans.loading.store import open_store
from curvewatch.plans.loading.updates import merge_mobility_releases
from curvewatch.plans.questions import read_answer
from curvewatch.plans.stored_questions import (
    answer_questions_from_store,
    answer_questions_from_work_tables,
    refresh_answers,
)
from curvewatch.session import temporary_settings
from curvewatch.sources.mobility import is_national, read_mobility
from curvewatch.sources.stored import TransactionalTable
from tests.support import movement, on, report, make_revision, rows_of, series


def test_refresh_updates_mobility_answers_after_new_release(
    spark, datasets, output_dir
):
    day = on("08-10")
    input_rows = {
        "case_reports": [
            report("Indonesia", day, 4, total=9, tests="1", continent="Oceania")
        ],
        "case_revisions": [
            make_revision(
                1, "08-14 10:00", "Indonesia", day, 5, total=20_001, continent="Asia"
            )
        ],
        "mobility_reports": [
            movement("Indonesia", day, every=1),
            movement("B", day, every=-2),
        ],
    }
    answers_df = answer_questions_from_store(spark, datasets(**input_rows), output_dir)
    assert answers_df.columns == [
        "question",
        "name",
        "date",
        "end_date",
        "category",
        "rank",
        "value",
    ]
    assert {
        ("q01_locations_in_continent", "Indonesia", None, None, None, None, None),
        ("q06_monthly_cases_by_continent", "Asia", on("08-01"), None, None, None, 5.0),
        ("q12_top_mobility_change", "B", None, None, "parks", 1, 2.0),
        (
            "q13_mobility_after_threshold",
            "Indonesia",
            day,
            None,
            "workplaces",
            None,
            1.0,
        ),
    } <= set(rows_of(answers_df))

    commits_before = sorted(Path(output_dir).rglob("commit=*"))
    refresh_answers(spark, output_dir)
    assert sorted(Path(output_dir).rglob("commit=*")) == commits_before

    release = [(1, on("08-17"), "Indonesia,,,2020-08-10,-7,,-30,0,-9,0")]
    merge_mobility_releases(
        spark, datasets(**input_rows, mobility_lines=release), output_dir
    )
    refresh_answers(spark, output_dir)
    assert ("parks", 1, "Indonesia", 30.0) in rows_of(
        read_answer(spark, output_dir, "q12_top_mobility_change")
    )
    assert rows_of(read_answer(spark, output_dir, "q13_mobility_after_threshold")) == [
        (day, "Indonesia", -7, None, -9)
    ]


def test_national_filter_pushdown_skips_most_regional_rows(spark, datasets, output_dir):
    regions = [None, "", *map(str, range(48))]
    rows = [
        movement("A", on("04-01", offset), region, every=offset)
        for offset in range(100)
        for region in regions
    ]
    input_dir = datasets(
        mobility_reports=[
            *rows,
            movement(None, None),
            movement("A", "04-01", None, "Town"),
        ]
        * 2
    )
    with temporary_settings(spark, {"parquet.page.row.count.limit": "100"}):
        assert merge_mobility_releases(spark, input_dir, output_dir).count() == 4_902
    national_df = read_mobility(spark, open_store(spark, output_dir)).filter(
        is_national()
    )
    assert len(national_df.collect()) == 101
    scan = national_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 101 <= scan.metrics().apply("numOutputRows").value() < len(rows) / 5


def test_cli_runs_job_from_store_only_if_table_is_loaded(
    spark, datasets, output_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    load_mobility_reports(
        spark,
        datasets(mobility_reports=[movement("Zed", "04-01", every=-37)]),
        output_dir,
    )
    assert (
        cli.main(["run", "top_mobility_change", "--input", f"store:{output_dir}"]) == 0
    )
    assert "Zed| 37.0" in capsys.readouterr().out
    assert cli.main(["run", "second_waves", "--input", f"store:{output_dir}"]) == 1


def test_reuses_committed_work_tables_and_rebuilds_partial_ones(
    spark, datasets, output_dir
):
    enrich_case_series(
        spark, datasets(case_reports=series("stored", [0] * 15 + [51])), output_dir
    )
    spark.range(1).write.parquet(f"{output_dir}/mask_days/commit=000000001-stopped")
    periods = [("2020-04-01", "2020-04-01"), ("2020-04-03", "2020-04-03")]
    input_dir = datasets(
        case_reports=series("A", [1, 2]),
        response_measures=[("A", "MasksMandatory", *period) for period in periods],
    )
    assert rows_of(answer_questions_from_work_tables(spark, input_dir, output_dir)) == [
        ("q08", None, on("04-01"), 1),
        ("q08", None, on("04-03"), 1),
        ("q09", "Europe", on("04-01"), 1),
        ("q09", "Europe", on("04-02"), 2),
        ("q10", "stored", None, 15),
        ("q11", "stored", None, None),
    ]


def test_place_database_builds_hierarchy_with_stable_ids(spark, datasets, output_dir):
    def build_places(**input_rows):
        place_rows = rows_of(
            build_place_database(spark, datasets(**input_rows), output_dir)
        )
        names_by_id = {row[3]: row[:3] for row in place_rows}
        assert len(names_by_id) == len(place_rows) and None not in names_by_id
        return names_by_id, {
            row[:3]: (names_by_id.get(row[4]), *row[5:]) for row in place_rows
        }

    input_rows = {
        "case_reports": series("Zed", [1, 2]) * 2,
        "response_measures": [
            (" zed", "M", None, None),
            ("Zed", "M", None, None),
            ("Nowhere", "M", "", ""),
        ],
        "mobility_reports": [
            *[
                movement(country, "04-01", "North", "Town")
                for country in ("ZED", "Zed", "Zed")
            ],
            movement("Zed", "04-01", "", "North"),
        ],
    }
    original_ids, places = build_places(**input_rows)
    assert places == {
        ("Nowhere", None, None): (None, 0, 1, 0),
        ("Zed", None, None): (None, 2, 2, 0),
        ("Zed", None, "North"): (("Zed", None, None), 0, 0, 1),
        ("Zed", "North", None): (("Zed", None, None), 0, 0, 0),
        ("Zed", "North", "Town"): (("Zed", "North", None), 0, 0, 2),
    }
    assert (
        "location"
        not in TransactionalTable(spark, f"{output_dir}/case_facts").read().columns
    )
    new_ids, _ = build_places(case_reports=series("Aland", [1]))
    combined_ids, _ = build_places(
        **input_rows | {"case_reports": series("Zed", [1]) + series("Aland", [1])}
    )
    assert combined_ids == original_ids | new_ids and len(combined_ids) == 6
