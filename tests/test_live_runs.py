"""Test that stateful streaming run detection matches the batch results."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from curvewatch.operators.series import streak_runs
from curvewatch.sources.cases import LOCATION_KEY, case_series, read_cases
from curvewatch.streaming.cases import stream_zero_case_runs
from curvewatch.streaming.runs import Stretches
from tests.messy_data import generate_messy_datasets
from tests.support import (
    assert_same_rows,
    publish_dataset_file,
    on,
    report,
    rows_of,
    series,
)


@given(
    st.dictionaries(st.integers(-9, 30), st.booleans(), min_size=1),
    st.randoms(),
    st.booleans(),
)
def test_runs_are_independent_of_arrival_order(day_flags, rng, break_on_gap):
    state = Stretches([], [], [])
    for day in rng.sample([*day_flags] * 2, 2 * len(day_flags)):
        state = state.united(Stretches([day], [day], [day_flags[day]]))
    expected_runs = [[]]
    for day in sorted(day_flags):
        if not day_flags[day] or (break_on_gap and day - 1 not in day_flags):
            expected_runs.append([])
        expected_runs[-1] += [day] * day_flags[day]
    assert state.runs(2, break_on_gap) == [
        (run[0], run[-1], len(run)) for run in expected_runs if len(run) >= 2
    ]
    assert len(state.met) == sum(
        day_flags.get(day - 1) != flag for day, flag in day_flags.items()
    )


def test_late_reports_extend_split_and_end_runs_across_restarts(
    spark, tmp_path, output_dir
):
    def publish_and_process(reports) -> list[tuple]:
        publish_dataset_file(tmp_path, "case_reports", reports)
        return rows_of(
            stream_zero_case_runs(spark, str(tmp_path), output_dir, min_streak=3)
        )

    initial_reports = series("A", [0] * 100 + [...] * 2 + [0] * 3) + series(
        "B", [0, 0, ..., 0]
    )
    assert publish_and_process(initial_reports) == [
        ("A", on("04-01"), on("07-14"), 103),
        ("B", on("04-01"), on("04-04"), 3),
    ]
    late_reports = [
        report("A", "07-10", None),
        report("A", "07-11", 0),
        report("B", "04-03", 5),
    ]
    assert publish_and_process(late_reports + initial_reports) == [
        ("A", on("04-01"), on("07-09"), 100),
        ("A", on("07-11"), on("07-14"), 4),
    ]

    state_df = spark.read.format("statestore").load(
        f"{output_dir}/live_quiet_runs/_checkpoint"
    )
    assert rows_of(state_df.select("key.entity", size("value.groupState.firsts"))) == [
        ("A", 3),
        ("B", 3),
    ]


@pytest.mark.parametrize("break_on_gap", [False, True])
def test_streaming_runs_match_batch_after_each_input_file(
    spark, tmp_path, output_dir, break_on_gap
):
    reports = generate_messy_datasets(seed=6)["case_reports"]
    for file_rows in (random.Random(0).sample(reports, len(reports) // 2), reports):
        publish_dataset_file(tmp_path, "case_reports", file_rows)
        streamed_df = stream_zero_case_runs(
            spark, str(tmp_path), output_dir, min_streak=3, break_on_gap=break_on_gap
        )
        daily_df = case_series(
            read_cases(spark, str(tmp_path)).filter("total_cases >= 50"), "new_cases"
        )
        assert_same_rows(
            streamed_df,
            streak_runs(daily_df, LOCATION_KEY, col("new_cases") == 0, 3, break_on_gap),
        )
