"""Tests for the command-line interface."""

import pytest

from curvewatch import cli
from curvewatch.jobs import all_jobs
from curvewatch.plans.questions import read_answer
from curvewatch.sources.stored import TransactionalTable
from tests.support import report, rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


@pytest.fixture
def data(datasets):
    return datasets(
        case_reports=[
            report("A", "04-02", total=3, continent="Oceania"),
            report("B", "04-02"),
        ]
    )


def test_list_shows_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(all_jobs())


def test_describe_shows_job_parameters(capsys):
    assert cli.main(["describe", "second_waves"]) == 0
    assert "--param min_streak=14" in capsys.readouterr().out


@pytest.mark.parametrize("continents", ['["Oceania", "Asia"]', "Oceania"])
def test_run_writes_result_table(spark, data, output_dir, continents):
    parameters = [
        "--param",
        f"continents={continents}",
        "--param",
        "date=2020-04-02",
        "--param",
        "above=2",
    ]
    assert (
        cli.main(
            [
                "run",
                "locations_above_on_date",
                "--input",
                data,
                "--output",
                output_dir,
                *parameters,
            ]
        )
        == 0
    )
    assert rows_of(
        TransactionalTable(spark, f"{output_dir}/locations_above_on_date").read()
    ) == [("A",)]


def test_questions_command_accepts_per_question_parameters(spark, data, output_dir):
    parameter = "q01_locations_in_continent.continent=Oceania"
    assert (
        cli.main(
            ["questions", "--input", data, "--output", output_dir, "--param", parameter]
        )
        == 0
    )
    assert rows_of(read_answer(spark, output_dir, "q01_locations_in_continent")) == [
        ("A",)
    ]


def test_user_errors_are_reported_without_traceback(data, tmp_path, capsys):
    assert cli.main(["run", "second_waves", "--input", str(tmp_path)]) == 1
    assert "holds no case_reports" in capsys.readouterr().err
    assert (
        cli.main(
            ["run", "reports_on_date", "--input", data, "--param", "date=yesterday"]
        )
        == 1
    )
    assert "yesterday" in capsys.readouterr().err
    for bad_args in (
        ["third_waves"],
        ["second_waves", "--param", "colour=red"],
        ["second_waves", "--param", "days"],
    ):
        with pytest.raises(SystemExit, match="2"):
            cli.main(["run", *bad_args, "--input", data])
