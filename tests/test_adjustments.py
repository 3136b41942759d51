"""Tests for backlog redistribution, seasonal decomposition, sequence mining and nowcasting.

Results are checked against hand-computed examples and held-out days.
"""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from curvewatch.models.nowcast import nowcast_case_counts
from curvewatch.operators.sequences import frequent_sequences
from curvewatch.plans.cases.backlogs import redistribute_case_backlogs
from curvewatch.plans.measures.escalations import common_measure_sequences
from curvewatch.plans.mobility.trends import decompose_mobility_series
from curvewatch.sources.cases import read_cases
from curvewatch.sources.revisions import read_revisions
from curvewatch.sources.stored import TransactionalTable
from tests.support import (
    assert_same_rows,
    at,
    movement,
    on,
    report,
    make_revision,
    rows_of,
    series,
)


def test_redistributes_backlogs_and_corrections_to_earlier_days(
    spark, datasets, output_dir
):
    scenarios = {
        "correction": ([2, 6, -4, 1], [1, 3, 0, 1], [0] * 4),
        "overdrawn": ([2, None, -5, ..., 4], [0, 0, 4], [0, -3, 0]),
        "spike": (
            [10, 10, 20, 90, 10, 10, 10, 10],
            [30, 30, 60, 10, 10, 10, 10, 10],
            [0] * 8,
        ),
        "spike after nothing": ([0, 90, *[1] * 6], [0, 90, *[1] * 6], [0] * 8),
    }
    data = datasets(
        case_reports=[
            row
            for name, (cases, *_) in scenarios.items()
            for row in series(name, cases) * 2
        ]
    )
    redistribute_case_backlogs(spark, data, output_dir)
    rows = rows_of(redistribute_case_backlogs(spark, data, output_dir))
    assert [row[3:] for row in rows] == [
        pair for _, *columns in scenarios.values() for pair in zip(*columns)
    ]
    assert (
        rows_of(TransactionalTable(spark, f"{output_dir}/adjusted_cases").read())
        == rows
    )


def test_decomposition_recovers_linear_trend_and_weekly_seasonality(spark, datasets):
    seasonal = [3, 2, 1, 0, 4, -4, -6]
    rows = [
        movement(
            "A", on("04-06", n), parks=2 * n + seasonal[n % 7], workplaces="7" * (n < 8)
        )
        for n in range(15)
    ]
    rows += [rows[0], movement("A", "04-06", "", workplaces=21)]
    components = [
        row[3:]
        for row in rows_of(
            decompose_mobility_series(spark, datasets(mobility_reports=rows))
        )
    ]
    for n, (category, date, *values) in enumerate(components[:15]):
        trend, remainder = (2 * n, 0) if 3 <= n < 12 else (None, None)
        assert (category, date) == ("parks", on("04-06", n))
        assert values == [2 * n + seasonal[n % 7], trend, seasonal[n % 7], remainder]
    observed = [14, *[7] * 7]
    trends = [None, None, None, 8, 7, None, None, None]
    assert [row[2:] for row in components[15:]] == [
        (*pair, None, None) for pair in zip(observed, trends)
    ]


def test_measure_sequences_match_hand_computed_results(spark, datasets):
    starts = {
        "X": {"a": 0, "b": 2, "c": 9},
        "Y": {"a": 1, "c": 4, "b": 4},
        "Z": {"a": 0, "d": 1, "b": 1, "c": 3},
    }
    rows = [
        (name, code, str(on("03-01", n)), "NA")
        for name, offsets in starts.items()
        for code, n in offsets.items()
    ]
    rows += [
        ("X", "a", "2020-05-01", None),
        ("Y", "c", "2020-01-02", "2020-01-01"),
        ("W", "a", "2020-03-01", ""),
    ]
    data = datasets(response_measures=rows * 2)
    assert rows_of(common_measure_sequences(spark, data, min_countries=2)) == [
        (["a", "b", "c"], 2, 2 / 3, 6.0),
        (["a", "b"], 3, 0.75, 2.0),
        (["a", "c"], 3, 0.75, 5.0),
        (["b", "c"], 2, 2 / 3, 4.5),
    ]
    assert (
        common_measure_sequences(spark, data, min_countries=2, min_share=0.51).count()
        == 2
    )


def test_frequent_sequences_without_broadcast_match_brute_force(spark):
    rng, spans = random.Random(0), defaultdict(list)
    histories = [
        sorted((item + rng.randrange(4), item) for item in rng.sample(range(7), 5))
        for _ in range(40)
    ]
    for events in (
        events
        for history in histories
        for n in range(1, 6)
        for events in combinations(history, n)
    ):
        if all(prev[0] < curr[0] for prev, curr in pairwise(events)):
            spans[tuple(item for _, item in events)].append(
                events[-1][0] - events[0][0]
            )
    rows = [
        (entity, item, on("01-01", n))
        for entity, history in enumerate(histories)
        for n, item in history
    ]
    first_occurrences_df = spark.createDataFrame(
        rows, "entity int, item int, date date"
    ).coalesce(2)
    sequences_df = frequent_sequences(
        first_occurrences_df, "entity", "item", 3, max_broadcast_bytes=0
    )
    actual = {tuple(row[0]): row[1:] for row in sequences_df.collect()}
    assert actual == {
        items: pytest.approx(
            (
                len(durations),
                len(durations) / len(spans[items[:-1]]),
                np.mean(durations),
            )
        )
        for items, durations in spans.items()
        if len(items) > 1 and len(durations) >= 3
    }
    assert max(map(len, actual)) >= 4


def test_nowcast_learns_synthetic_reporting_delays(spark, datasets):
    # Each day's count is reported as 149 after one day, 179 after two days and 199 after three.
    steps = [
        (name, n, *step)
        for name in range(60)
        for n in range(10, 21)
        for step in enumerate([149, 179, 199], 1)
    ]
    revisions = [
        make_revision(
            revision_id, f"08-{n + delay} 23:59:59", str(name), f"08-{n}", cases
        )
        for revision_id, (name, n, delay, cases) in enumerate(steps)
        if (name, n) != (0, 17)
    ]
    revisions.append(
        make_revision(-1, "08-20 10:00", "withdrawn", "08-16", withdrawn=True)
    )
    reports = [report("withdrawn", "08-16", 5), report("settled", "08-20", 100)]
    data = datasets(case_reports=reports, case_revisions=revisions)
    rows = {
        (row[1], row[2].day): row[3:]
        for row in rows_of(nowcast_case_counts(spark, data, as_of=["2020-08-21"]))
    }
    assert len(rows) == 61 * 7 and rows["settled", 20] == (100, 100, 100)
    assert [rows["0", n][:2] for n in range(17, 21)] == [
        (None, None),
        (199, 199),
        (179, 199),
        (149, 199),
    ]
    assert [rows["0", n][2] for n in range(14, 21)] == pytest.approx([199] * 7, abs=1.5)


def test_nowcast_ignores_revisions_after_as_of_date(spark, sample_dir):
    revisions_df = read_revisions(spark, sample_dir)
    snapshot = {
        "case_reports": read_cases(spark, sample_dir),
        "case_revisions": revisions_df.filter(
            revisions_df.issued_at < at("08-24 00:00")
        ),
    }
    full_df, snapshot_df = (
        nowcast_case_counts(spark, data, as_of=["2020-08-23"])
        for data in (sample_dir, snapshot)
    )
    assert_same_rows(full_df.drop("actual"), snapshot_df.drop("actual"))
    assert snapshot_df.filter("NOT reported <=> actual").isEmpty()
