"""Tests for batch jobs against hand-computed results, using small inputs and non-default parameters."""

import math

import pytest
from pyspark.sql.functions import col

from curvewatch.functions.distributions import gamma_quantile
from curvewatch.jobs import all_jobs
from tests.support import in_order, movement, on, report, make_revision, rows_of, series

NAN = float("nan")


@pytest.fixture
def on_rows(spark, datasets):
    """``on_rows(**datasets)`` returns a function that runs a named job on the datasets and returns its sorted rows."""

    def make_runner(**rows_by_dataset):
        data_dir = datasets(**rows_by_dataset)
        return lambda job_name, collect=rows_of, **kwargs: collect(
            all_jobs()[job_name](spark, data_dir, **kwargs)
        )

    return make_runner


def measure(country, start, end, code="M"):
    return (
        country,
        code,
        *[
            f"2020-{text}" if text and text[0].isdigit() else text
            for text in (start, end)
        ],
    )


def test_locations_are_sorted_by_latest_total(on_rows):
    totals = {"B": 5, "D": 900, "A": 5, "C": 70}
    latest_reports = [
        report(name, "04-02", total=total) for name, total in totals.items()
    ]
    run = on_rows(case_reports=[report("A", "04-01", total=999), *latest_reports])
    assert [row[0] for row in run("locations_by_latest_total", in_order)] == [
        "D",
        "C",
        "A",
        "B",
    ]


def test_revisions_per_issue_day_are_sorted(on_rows):
    events = [
        ("08-16 00:00", False),
        ("08-14 23:59", True),
        ("08-15 12:00", True),
        ("08-14 00:00", False),
    ] * 2
    rows = [
        make_revision(n, issued, "A", "04-01", withdrawn=withdrawn)
        for n, (issued, withdrawn) in enumerate(events)
    ]
    assert on_rows(case_revisions=rows + rows[:1])(
        "revisions_per_issue_day", in_order
    ) == [
        (on("08-14"), False, 2),
        (on("08-14"), True, 2),
        (on("08-15"), True, 2),
        (on("08-16"), False, 2),
    ]


def test_point_in_time_query_excludes_later_reports_and_revisions(on_rows):
    run = on_rows(
        case_reports=series("A", [1, 2, 3]),
        case_revisions=[
            make_revision(1, "08-14 10:00", "A", "04-01", 9),
            make_revision(2, "08-15 10:00", "A", "04-02", withdrawn=True),
        ],
    )
    expected = {
        "2020-04-03T01:00:00+02:00": [1, 2],
        "2020-08-14T10:00:00Z": [9, 2, 3],
        "2020-08-16T00:00:00Z": [9, 3],
    }
    for as_of, counts in expected.items():
        assert [row[2] for row in run("cases_as_known_at", instant=as_of)] == counts


def test_open_ended_measure_is_neither_lifted_nor_reintroduced(on_rows):
    open_ended = [measure("A", "04-01", "NA"), measure("A", "08-05", "08-09")]
    run = on_rows(
        response_measures=[
            *open_ended,
            measure("B", "04-01", "04-10"),
            measure("B", "08-05", ""),
        ]
    )
    assert run("watch_windows_after_lifting", days=3) == [
        ("B", "M", on("04-11"), on("04-13"))
    ]
    assert run("reintroduced_measures") == [("B", "M", 2)]


def test_deduplicates_notices_with_same_date_set(on_rows):
    first, second = on("04-01"), on("04-02")
    date_lists = [[first, second], [second, None, first, first], [first], [], None]
    run = on_rows(
        measure_notices=[
            (notice_id, "A", "M", dates) for notice_id, dates in enumerate(date_lists)
        ]
    )
    assert run("distinct_notices") == [("A", "M", 3)]


def test_continent_audit_reports_only_minority_labels(on_rows):
    labels = {"A": ["Asia", "Europe", "Europe", "Asia", ""], "tied": ["Asia", "Europe"]}
    rows = [
        report(name, on("04-01", n), continent=label)
        for name in labels
        for n, label in enumerate(labels[name])
    ]
    assert on_rows(case_reports=rows)("continent_label_audit") == [
        ("A", None, 1, "Asia")
    ]


def test_stuck_series_starts_on_first_day_of_constant_value(on_rows):
    frozen = [
        movement("frozen", on("03-01", n), parks=min(n, 30) if n != 50 else "NA")
        for n in range(130)
    ]
    sparse = [movement("sparse", date, parks=4) for date in ("04-01", "04-29")]
    disputed = [movement("disputed", on("04-01", n), parks=4) for n in range(30)]
    run = on_rows(
        mobility_reports=[
            *frozen,
            *sparse * 20,
            *disputed,
            movement("disputed", "04-21", parks=5),
        ]
    )
    stuck_row = ("frozen", None, None, "parks", 30, on("03-31"), on("03-01", 129), 99)
    assert run("stuck_mobility_series") == [stuck_row]
    assert run("stuck_mobility_series", min_span_days=20, min_readings=2) == [
        ("disputed", None, None, "parks", 4, on("04-01"), on("04-20"), 20),
        stuck_row,
        ("sparse", None, None, "parks", 4, on("04-01"), on("04-29"), 2),
    ]


def test_detects_spikes_against_median_of_neighbours(on_rows):
    run = on_rows(case_reports=series("A", [2, 4, 21, 90, 10, ..., NAN, 500]) * 2)
    spikes = run("case_spikes", days=2, min_neighbours=3, above=20, factor=2.5)
    assert spikes == [("A", on("04-03"), 21, 7.0, 4), ("A", on("04-04"), 90, 10.0, 3)]
    assert run("case_spikes", days=2, min_neighbours=4, above=20, factor=3) == []


def test_positivity_covers_interval_between_test_reports(on_rows):
    counts = [
        (7, "100"),
        (5, "NA"),
        (NAN, ""),
        (15, "300.0"),
        (None, "400"),
        (3, "400"),
    ]
    run = on_rows(
        case_reports=[
            report("A", on("04-01", n), cases, tests=tests)
            for n, (cases, tests) in enumerate(counts)
        ]
    )
    assert run("positivity_between_test_reports") == [
        ("A", on("04-04"), on("04-01"), 200, 20, 0.1),
        ("A", on("04-05"), on("04-04"), 100, None, None),
        ("A", on("04-06"), on("04-05"), 0, 3, None),
    ]


def test_rollup_computes_share_of_parent_level(on_rows):
    asia = series("C", [4, -4], continent="Asia") + series("D", [NAN], continent="Asia")
    run = on_rows(
        case_reports=series("A", [1, 2]) * 2
        + series("B", [9])
        + asia
        + series("World", [99], continent="")
    )
    assert [(*row[:3], *row[4:]) for row in run("case_rollup_report")] == [
        ("continent", "Asia", None, 0, 0.0),
        ("continent", "Europe", None, 12, 1.0),
        ("location", "Asia", "C", 0, None),
        ("location", "Asia", "D", None, None),
        ("location", "Europe", "A", 3, 0.25),
        ("location", "Europe", "B", 9, 0.75),
        ("world", None, None, 12, None),
    ]


def test_coverage_ignores_duplicates_but_flags_null_vs_empty_as_conflict(on_rows):
    duplicates = [
        movement("A", "04-01", region, every=0, parks="NA", workplaces="1.5")
        for region in (None, "", "")
    ]
    run = on_rows(
        mobility_reports=[
            *duplicates,
            movement("A", "04-05"),
            movement("A", "04-05", parks=""),
        ]
    )
    assert run("mobility_coverage") == [
        ("A", None, None, on("04-01"), on("04-05"), 5, 2, 1, ["parks", "workplaces"])
    ]


def test_active_measures_count_intervals_countries_and_newly_active_countries(on_rows):
    rows = [
        measure("A", "04-01", "04-02"),
        measure("A", "04-02", "04-03"),
        measure("B", "04-03", "NA"),
    ]
    run = on_rows(
        response_measures=[
            *rows,
            measure("C", "04-03", "04-01"),
            measure("C", "04-06", "04-06"),
        ]
    )
    assert [row[1:] for row in run("active_measures_daily", open_end="2020-04-04")] == [
        (on("04-01"), 1, 1, 1),
        (on("04-02"), 2, 1, 0),
        (on("04-03"), 2, 2, 1),
        (on("04-04"), 1, 1, 0),
        (on("04-06"), 1, 1, 1),
    ]


def test_mobility_scores_apply_three_missing_value_strategies(on_rows):
    rows = [
        movement("A", on("04-01", n), parks=value)
        for n, value in enumerate([-8, 4, "NA", None])
    ]
    scores = on_rows(
        mobility_reports=[*rows, rows[0], movement("A", "04-01", "North", parks=99)]
    )("mobility_scores")
    assert ("A", "parks", 4, 2, 3.0, 4.0, 6.0) in scores and (
        "A",
        "workplaces",
        4,
        0,
        0.0,
        None,
        None,
    ) in scores


def test_per_capita_rates_use_latest_population_and_rank_only_complete_weeks(on_rows):
    daily_cases = {
        "A": [1] * 8,
        "B": [2] * 7,
        "C": [1] * 7,
        "gap": [9] * 6 + [NAN],
        "unknown": [1] * 7,
    }
    estimates = [
        ("A", 2018, 9),
        ("A", 2018, 700),
        ("A", 2017, 5),
        ("A", 2019, 0),
        ("A", 2020, 1),
        ("A", None, 1),
    ]
    estimates += [("B", 2011, 1_400), ("C", 2019, 7_000), ("gap", 2019, 100_000)]
    run = on_rows(
        case_reports=[
            row
            for name, counts in daily_cases.items()
            for row in series(name, counts, start="04-06")
        ]
        * 2,
        population_estimates=[
            (estimate_id, *estimate) for estimate_id, estimate in enumerate(estimates)
        ],
    )
    assert run("cases_per_capita", last_year=2019) == [
        ("A", on("04-06"), 7, 7, 700, 1_000.0, 1),
        ("A", on("04-13"), 1, 1, 700, pytest.approx(1_000 / 7), None),
        ("B", on("04-06"), 7, 14, 1_400, 1_000.0, 1),
        ("C", on("04-06"), 7, 7, 7_000, 100.0, 3),
        ("gap", on("04-06"), 6, 54, 100_000, 54.0, None),
        ("unknown", on("04-06"), 7, 7, None, None, None),
    ]


def gamma_cdf(shape: int, value: float) -> float:
    return 1 - math.fsum(
        math.exp(k * math.log(value) - value - math.lgamma(k + 1)) for k in range(shape)
    )


@pytest.mark.parametrize("share", [0.025, 0.975])
def test_gamma_quantile_inverts_cdf(spark, share):
    shapes_df = spark.createDataFrame(
        [(shape,) for shape in (1, 2, 17, 200, 201, 999, 20_000)], "shape long"
    )
    for shape, quantile in shapes_df.withColumn(
        "quantile", gamma_quantile(col("shape"), share)
    ).collect():
        assert gamma_cdf(shape, quantile) == pytest.approx(share, abs=1e-10)


def test_reproduction_numbers_divide_cases_by_infection_pressure(on_rows):
    curves = {
        "doubling": [2**n for n in range(9)],
        "silent": [0, -5] + [0] * 6 + [3],
        "broken": [1] * 8 + [..., 1],
    }
    run = on_rows(
        case_reports=[
            row for name, counts in curves.items() for row in series(name, counts)
        ]
    )
    doubling_row, zero_pressure_row = run("reproduction_numbers", weights=[3, 1])
    # The 7-day window has 508 cases; lagged by one day it has 254, and by two days 127.
    assert doubling_row[:5] == (
        "doubling",
        on("04-09"),
        508,
        222.25,
        pytest.approx(509 / 222.45),
    )
    assert [
        gamma_cdf(509, bound * 222.45) for bound in doubling_row[5:]
    ] == pytest.approx([0.025, 0.975])
    assert zero_pressure_row == ("silent", on("04-09"), 3, 0.0, None, None, None)


def test_constant_incidence_yields_first_reproduction_number_on_day_21(on_rows):
    [row] = on_rows(case_reports=series("A", [100] * 21))("reproduction_numbers")
    assert row[1:5] == (
        on("04-21"),
        700,
        pytest.approx(700),
        pytest.approx(701 / 700.2),
    )


def test_ongoing_measures_are_right_censored(on_rows):
    end_dates = {
        "A": "04-02",
        "B": "04-10",
        "C": "04-11",
        "D": "NA",
        "E": "03-01",
        "F": "soon",
    }
    rows = [measure(country, "04-01", end) for country, end in end_dates.items()]
    run = on_rows(
        response_measures=[
            *rows,
            rows[0],
            measure("G", "04-06", ""),
            measure("H", "04-11", "NA"),
        ]
    )
    assert run("measure_duration_curves", cut_off="2020-04-10") == [
        ("M", 2, 5, 1, 0, 0.8),
        ("M", 5, 4, 0, 1, 0.8),
        ("M", 10, 3, 1, 2, pytest.approx(0.8 * 2 / 3)),
    ]


def test_interpolates_gaps_without_extrapolating(on_rows):
    values = {0: "NA", 1: 2, 3: "", 4: 7, 5: None}
    rows = [
        movement("A", on("04-01", offset), parks=value)
        for offset, value in values.items()
    ]
    filled = on_rows(
        mobility_reports=[*rows, *rows, movement("A", "04-05", "", parks=9)]
    )("fill_mobility_gaps")
    assert [row[6] for row in filled] == [None, 2, 4, 6, 8, None]
    assert [row[-1] for row in filled] == [[], [], ["parks"], ["parks"], [], []]
