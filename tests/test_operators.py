"""Test the generic operators against hand-computed results and brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from curvewatch.operators import day_sets, intervals, ordering, ranking, series
from curvewatch.operators.least_squares import conjugate_gradients, build_gram_operator
from curvewatch.operators.quantiles import histogram_summary
from curvewatch.operators.reshape import explode_non_null
from curvewatch.operators.skew import find_hot_keys, salted_join
from curvewatch.session import temporary_settings
from tests.support import assert_same_rows, in_order, on, rows_of

KEY_COLUMNS = ["key"]


@pytest.fixture
def daily(spark):
    def make_daily_df(*values):
        rows = [
            ("a", on("04-01", index), value)
            for index, value in enumerate(values)
            if value is not ...
        ]
        return spark.createDataFrame(rows[::-1], "key string, date date, value bigint")

    return make_daily_df


@pytest.fixture
def many_ranges(spark):
    """Spread small inputs over multiple shuffle partitions to simulate large datasets."""
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    ):
        yield


@pytest.fixture(scope="module")
def spans():
    """Generate random intervals around the Unix epoch to cover negative and positive epoch days."""
    rng = random.Random(5)
    starts = [rng.randrange(-90, 90) for _ in range(90)]
    ends = [start + rng.choice([0, 1, 2, 6, 40]) for start in starts]
    return [
        (
            rng.choice("ab"),
            rng.choice("uvwxyz"),
            on("1970-01-01", start),
            on("1970-01-01", end),
        )
        for start, end in zip(starts, ends)
    ]


@pytest.fixture(scope="module")
def span_rows(spark, spans):
    return spark.createDataFrame(
        spans, "key string, label string, date_start date, date_end date"
    )


def date_range(start, end):
    return [on(str(start), offset) for offset in range((end - start).days + 1)]


def collect_last_column(df):
    return [row[-1] for row in rows_of(df)]


def test_streak_resets_on_false_or_null_condition(daily):
    streaks_df = series.with_streak(
        daily(0, 0, 3, 0, None, 0, 0), KEY_COLUMNS, col("value") == 0
    )
    assert collect_last_column(streaks_df) == [1, 2, 0, 1, 0, 1, 2]


@pytest.mark.parametrize(
    ("break_on_gap", "streaks", "lengths"),
    [(False, [1, 2, 3], [3]), (True, [1, 2, 1], [2, 1])],
)
def test_date_gap_resets_streak_only_with_break_on_gap(
    daily, break_on_gap, streaks, lengths
):
    df = daily(0, 0, ..., 0)
    is_zero = col("value") == 0
    assert (
        collect_last_column(
            series.with_streak(df, KEY_COLUMNS, is_zero, break_on_gap=break_on_gap)
        )
        == streaks
    )
    assert (
        collect_last_column(
            series.streak_runs(df, KEY_COLUMNS, is_zero, break_on_gap=break_on_gap)
        )
        == lengths
    )


def test_forward_sum_uses_calendar_day_window(daily):
    result_df = daily(1, 2, ..., ..., 4, None, -8).withColumn(
        "ahead", series.forward_sum("value", KEY_COLUMNS, days=2)
    )
    assert collect_last_column(result_df) == [2, None, -8, -8, None]


def test_first_threshold_crossing_is_strict_and_ignores_later_decrease(daily):
    crossings_df = series.first_threshold_crossings(
        daily(20, None, 21, 19, 25), KEY_COLUMNS, "value", [20, 24, 25]
    )
    assert rows_of(crossings_df) == [
        ("a", 20, on("04-03"), 21),
        ("a", 24, on("04-05"), 25),
    ]


def test_trend_rejects_unknown_grain(daily):
    with pytest.raises(ValueError, match="grain"):
        series.trend(daily(1), "value", "fortnight")


def test_explode_non_null_drops_nulls_and_preserves_scalars(spark):
    df = spark.createDataFrame(
        [([1, None, 1], 5), ([], None), (None, 6)], "many array<int>, one int"
    )
    assert rows_of(explode_non_null(df, "many")) == [(1, 5), (1, 5)]
    assert rows_of(explode_non_null(df, "one").select("one")) == [(5,), (6,)]


def test_expand_intervals_drops_inverted_intervals(spark):
    bounds = [(on("07-31"), on("08-01")), (on("08-03"), on("08-01"))]
    df = spark.createDataFrame(bounds, "date_start date, date_end date")
    assert collect_last_column(intervals.expand_intervals(df)) == [
        on("07-31"),
        on("08-01"),
    ]


def test_deduplicate_daily_values_matches_distinct(spark):
    rows = [
        (key, on("1970-01-01", n), n if n % 7 else None)
        for key in ("a", None)
        for n in range(-40, 40)
        if n % 5
    ]
    df = spark.createDataFrame(rows + rows[::3], "key string, date date, value bigint")
    assert_same_rows(
        day_sets.deduplicate_daily_values(df, KEY_COLUMNS, "value"), df.distinct()
    )


def test_expand_then_collapse_matches_merge_intervals(span_rows):
    keys = ["key", "label"]
    collapsed_df = day_sets.collapse_days(intervals.expand_intervals(span_rows), keys)
    assert_same_rows(
        collapsed_df, intervals.merge_intervals(span_rows, keys).drop("n_intervals")
    )


def test_active_periods_counts_intervals_per_day(span_rows, spans):
    periods_df = intervals.active_periods(
        intervals.to_boundary_events(span_rows, KEY_COLUMNS), KEY_COLUMNS
    )
    active_df = intervals.expand_intervals(periods_df).select("key", "date", "n_active")
    expected = Counter(
        (key, date) for key, _, start, end in spans for date in date_range(start, end)
    )
    assert rows_of(active_df) == sorted(
        (*key_and_date, count) for key_and_date, count in expected.items()
    )


def test_range_sums_match_brute_force_and_ignore_duplicates(spark, span_rows, spans):
    points = [
        ("a", on("1970-01-01", offset), offset if offset % 5 else None)
        for offset in range(-70, 70, 3)
    ]
    points_df = spark.createDataFrame(
        points + points[::4], "key string, date date, value bigint"
    )
    expected = [
        (
            key,
            label,
            start,
            end,
            sum(
                value or 0
                for k, date, value in points
                if k == key and start <= date <= end
            ),
        )
        for key, label, start, end in spans
    ]
    assert rows_of(
        intervals.add_range_sums(
            span_rows, points_df, KEY_COLUMNS, {"total": col("value")}
        )
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_task", [1_000, 5])
def test_overlapping_pairs_counts_each_shared_day_once(span_rows, spans, rows_per_task):
    periods_df = intervals.merge_intervals(span_rows, ["key", "label"])
    hot_keys_df = find_hot_keys(periods_df, KEY_COLUMNS, rows_per_task)
    pairs_df = intervals.overlapping_pairs(
        periods_df, KEY_COLUMNS, "label", bin_days=8, hot=hot_keys_df
    )
    active_days = sorted(
        {
            (key, date, label)
            for key, label, start, end in spans
            for date in date_range(start, end)
        }
    )
    expected = Counter(
        (first[2], second[2])
        for _, day_rows in itertools.groupby(active_days, key=lambda row: row[:2])
        for first, second in itertools.combinations(day_rows, 2)
    )
    shared_days_df = pairs_df.groupBy("label_a", "label_b").sum("shared_days")
    assert rows_of(shared_days_df) == sorted(
        (*pair, n_days) for pair, n_days in expected.items()
    )


@pytest.mark.parametrize("rows_per_task", [1_000, 5])
def test_join_days_to_periods_returns_all_containing_periods(
    spark, span_rows, spans, rows_per_task
):
    days = sorted({(key, date) for key, _, *bounds in spans[::3] for date in bounds})
    hot_keys_df = find_hot_keys(span_rows, KEY_COLUMNS, rows_per_task)
    joined_df = intervals.join_days_to_periods(
        spark.createDataFrame(days, ["key", "date"]),
        span_rows,
        KEY_COLUMNS,
        hot=hot_keys_df,
    )
    expected = [
        (*span, date)
        for span in spans
        for key, date in days
        if key == span[0] and span[2] <= date <= span[3]
    ]
    assert rows_of(joined_df) == sorted(expected)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    facts_df = spark.range(3_000).select(
        "id", when(col("id") < 2_000, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (0, "also hot"), (2_500, "cold")], "key bigint, name string"
    )
    assert find_hot_keys(facts_df, KEY_COLUMNS, 2_000) is None
    joined_df = salted_join(
        facts_df, lookup_df, KEY_COLUMNS, find_hot_keys(facts_df, KEY_COLUMNS, 50)
    )
    assert_same_rows(joined_df, facts_df.join(lookup_df, KEY_COLUMNS))
    assert (
        max(
            count
            for _, count in rows_of(joined_df.groupBy(spark_partition_id()).count())
        )
        < 2_000
    )


@pytest.mark.usefixtures("many_ranges")
def test_global_row_numbers_and_prefix_sums_across_partitions_with_ties(spark):
    values = [index * 37 % 50 for index in range(400)]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert in_order(ordering.add_global_row_number(df, ["value"], "number")) == list(
        zip(sorted(values), itertools.count(1))
    )
    prefix_sums_df = ordering.add_exclusive_prefix_sums(
        df, ["value"], {"before": col("value")}
    )
    assert rows_of(prefix_sums_df) == list(
        zip(sorted(values), itertools.accumulate(sorted(values), initial=0))
    )


@pytest.mark.usefixtures("many_ranges")
def test_hot_key_row_numbers_match_window_function(spark):
    key = when(col("id") < 500, col("id") % 2).otherwise(col("id") % 40 + 2)
    df = spark.range(600).select(key.alias("key"), (col("id") * 7 % 601).alias("time"))
    args = (KEY_COLUMNS, ["time"], "number", {"time": "next_time"})
    hot_keys_df = find_hot_keys(df, KEY_COLUMNS, 100)
    assert hot_keys_df.count() == 2
    assert_same_rows(
        ordering.add_row_number_per_key(df, *args, hot_keys_df),
        ordering.add_row_number_per_key(df, *args),
    )


def test_ranking_breaks_ties_by_key_and_optionally_skips_nulls(spark):
    df = spark.createDataFrame(
        [("b", -10), ("b", None), ("a", 5), ("c", None)], "key string, value int"
    )
    nulls_as_zero_df = ranking.rank_top_per_measure(df, KEY_COLUMNS, ["value"], 2)
    assert rows_of(nulls_as_zero_df) == [("value", 1, "a", 5), ("value", 2, "b", 5)]
    nulls_skipped_df = ranking.rank_top_per_measure(
        df, KEY_COLUMNS, ["value"], 3, missing_as_zero=False
    )
    assert rows_of(nulls_skipped_df) == [("value", 1, "b", 10), ("value", 2, "a", 5)]


def test_histogram_summary_computes_medians(spark):
    counts = [
        ("odd", 1, 2),
        ("odd", 5, 1),
        ("even", -9, 0),
        ("even", 1, 10**10),
        ("even", 2, 0),
        ("even", 4, 10**10),
    ]
    summary_df = histogram_summary(
        spark.createDataFrame(counts, "key string, value int, n bigint"),
        KEY_COLUMNS,
        "value",
        "n",
    )
    assert rows_of(summary_df) == [
        ("even", 2 * 10**10, 1, 2.5, 4),
        ("odd", 3, 1, 1.0, 5),
    ]


@pytest.mark.parametrize("max_dense", [10, 0])
def test_solves_normal_equations_with_and_without_dense_matrix(spark, max_dense):
    rows = [
        ([("x", 1), ("y", 2)], 1.0),
        ([("z", 3), ("x", -1)], 2.0),
        ([("y", 1)], 0.5),
        ([], 1.0),
    ]
    vectors_df = spark.createDataFrame(
        rows, "entries array<struct<unknown: string, value: int>>, weight double"
    )
    design_matrix = np.array([[1, 2, 0], [-1, 0, 3], [0, 1, 0]])
    rhs = np.array([1.0, -2.0, 4.0])
    gram_operator = build_gram_operator(
        vectors_df, pa.array(["x", "y", "z"]), max_dense
    )
    solution = conjugate_gradients(
        gram_operator, rhs, np.ones(3), np.zeros(3), np.full(3, 1e-10)
    )
    assert solution == pytest.approx(
        np.linalg.solve(design_matrix.T * [1, 2, 0.5] @ design_matrix, rhs)
    )
