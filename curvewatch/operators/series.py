"""Operators for daily time series: tables with one row per entity and day.

The date range bounds the length of a series, so per-entity windows stay small regardless of the number
of entities. This holds only after deduplication, which ``distinct_by_entity`` provides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    month,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from curvewatch.operators.partitioning import distinct_by, estimate_shuffle_partitions


def collect_series(
    df: DataFrame, entity_cols: Sequence[str], ordered: bool = True
) -> DataFrame:
    """Collect each entity's distinct rows into a ``series`` array, sorted by the other columns if ``ordered``.

    An entity must have at most a few distinct rows per day, so that the date range bounds the array size.
    Duplicates are removed before the shuffle, so their number does not matter.
    """
    series = collect_set(
        struct(*[name for name in df.columns if name not in entity_cols])
    )
    return df.groupBy(*entity_cols).agg(
        (sort_array(series) if ordered else series).alias("series")
    )


def distinct_by_entity(df: DataFrame, entity_cols: Sequence[str]) -> DataFrame:
    """Deduplicate and partition by entity in one shuffle, which downstream windows and aggregations reuse.

    ``distinct`` before a window would shuffle twice, and ``repartition`` before ``distinct`` would send
    every duplicate of a row to one task. For large inputs, the partition count scales with the input size.
    """
    if estimate_shuffle_partitions(df):
        return distinct_by(
            df.select(*entity_cols, *df.drop(*entity_cols).columns), entity_cols
        )
    return collect_series(df, entity_cols, ordered=False).select(
        *entity_cols, inline("series")
    )


def date_ordered_window(
    entity_cols: Sequence[str], date_col: str = "date"
) -> WindowSpec:
    """Return a per-entity window ordered by date, for ``lag``, ``lead`` and ``row_number``."""
    return Window.partitionBy(*entity_cols).orderBy(unix_date(col(date_col)))


def cumulative_window(entity_cols: Sequence[str], date_col: str = "date") -> WindowSpec:
    """Return a per-entity window over all rows up to and including the current row."""
    return date_ordered_window(entity_cols, date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def day_range_window(
    entity_cols: Sequence[str], start: int, end: int, date_col: str = "date"
) -> WindowSpec:
    """Return a per-entity window between calendar-day offsets ``start`` and ``end``; negative offsets look back."""
    return date_ordered_window(entity_cols, date_col).rangeBetween(start, end)


def forward_sum(
    value_col: str, entity_cols: Sequence[str], days: int = 7, date_col: str = "date"
) -> Column:
    """Sum a column over the next ``days`` calendar days, excluding the current day; null if there are no values."""
    return F.sum(value_col).over(day_range_window(entity_cols, 1, days, date_col))


def interpolate_days(
    days: DataFrame,
    entity_cols: Sequence[str],
    values: Sequence[str],
    date_col: str = "date",
) -> DataFrame:
    """Return one row per day in each entity's date range, with each original value and its ``filled_<value>``.

    Nulls are linearly interpolated between the nearest non-null values; leading and trailing nulls stay null.
    The neighbours are looked up before missing dates are added, so only the input rows are sorted, and only once.
    """
    epoch_day = unix_date(col(date_col))
    window = date_ordered_window(entity_cols, date_col)
    observed_days = {
        f"_day_{name}": when(isnotnull(name), epoch_day) for name in values
    }
    neighbour_exprs = {
        "_absent": coalesce(datediff(lead(date_col).over(window), date_col) - 1, lit(0))
    }
    for name in (*values, *observed_days):
        neighbour_exprs[f"_last_{name}"] = last(name, ignorenulls=True).over(
            cumulative_window(entity_cols, date_col)
        )
        neighbour_exprs[f"_next_{name}"] = expr(f"lead(`{name}`) IGNORE NULLS").over(
            window
        )
    neighbours_df = days.withColumns(observed_days).withColumns(neighbour_exprs)
    exploded_df = neighbours_df.withColumn(
        "_later", explode(sequence(lit(0), "_absent"))
    )
    original_values = {name: when(col("_later") == 0, col(name)) for name in values}

    def interpolate(name: str) -> Column:
        (prev_day, prev_value), (next_day, next_value) = (
            (col(f"_{side}__day_{name}"), col(f"_{side}_{name}"))
            for side in ("last", "next")
        )
        interpolated = prev_value + try_divide(
            (next_value - prev_value) * (epoch_day - prev_day), next_day - prev_day
        )
        return coalesce(name, interpolated).alias(f"filled_{name}")

    date_spine_df = exploded_df.withColumns(
        {date_col: date_add(date_col, "_later"), **original_values}
    )
    return date_spine_df.select(
        *entity_cols, date_col, *values, *map(interpolate, values)
    )


def with_streak(
    df: DataFrame,
    entity_cols: Sequence[str],
    condition: Column,
    output_col: str = "streak",
    break_on_gap: bool = False,
    date_col: str = "date",
) -> DataFrame:
    """Add the number of consecutive rows satisfying ``condition`` up to and including each row.

    The streak is 0 where the condition is false or null. Missing dates reset it only with ``break_on_gap``.
    """
    window = date_ordered_window(entity_cols, date_col)
    position = row_number().over(window)
    reset_position = when(~condition.eqNullSafe(True), position)
    if break_on_gap:
        reset_position = reset_position.when(
            datediff(date_col, lag(date_col).over(window)) > 1, position - 1
        )
    with_resets_df = df.withColumns({"_position": position, "_restart": reset_position})
    streak = col("_position") - coalesce(
        F.max("_restart").over(cumulative_window(entity_cols, date_col)), lit(0)
    )
    return with_resets_df.select(*df.columns, streak.alias(output_col))


def streak_runs(
    df: DataFrame,
    entity_cols: Sequence[str],
    condition: Column,
    min_length: int = 1,
    break_on_gap: bool = False,
    aggregates: Sequence[Column] = (),
    date_col: str = "date",
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` rows satisfying ``condition`` (gaps and islands).

    The output has the entity columns, ``run_start``, ``run_end``, ``length`` and any ``aggregates`` over the run.
    """
    if break_on_gap:
        run_id = unix_date(col(date_col)) - row_number().over(
            date_ordered_window(entity_cols, date_col)
        )
        matching_df = df.filter(condition).withColumn("_run", run_id)
    else:
        run_id = count_if(~condition.eqNullSafe(True)).over(
            cumulative_window(entity_cols, date_col)
        )
        matching_df = df.withColumn("_run", run_id).filter(condition)
    runs_df = matching_df.groupBy(*entity_cols, "_run").agg(
        F.min(date_col).alias("run_start"),
        F.max(date_col).alias("run_end"),
        count("*").cast("int").alias("length"),
        *aggregates,
    )
    return runs_df.filter(col("length") >= min_length).drop("_run")


def is_last_run(entity_cols: Sequence[str]) -> Column:
    """Return whether a row of ``streak_runs`` is its entity's latest run."""
    return col("run_end") == F.max("run_end").over(Window.partitionBy(*entity_cols))


def trend(
    df: DataFrame,
    value_col: str,
    grain: str,
    by: Sequence[str] = (),
    date_col: str = "date",
) -> DataFrame:
    """Sum a column per ``by`` group and ``day`` or ``month``, ordered by group and then by time."""
    periods = {
        "day": {date_col: col(date_col)},
        "month": {"year": year(date_col), "month": month(date_col)},
    }
    if grain not in periods:
        raise ValueError(f"grain must be one of {', '.join(periods)}, not {grain!r}")
    keys = [*by, *periods[grain]]
    return (
        df.withColumns(periods[grain])
        .groupBy(keys)
        .agg(F.sum(value_col).alias(value_col))
        .orderBy(keys)
    )


def entities_without_values(
    df: DataFrame,
    entity_cols: Sequence[str],
    value: Column,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Return the entities whose values are all null or, with ``zero_is_missing``, all null or 0."""
    has_value = (value != 0) if zero_is_missing else value.isNotNull()
    counts_df = df.groupBy(*entity_cols).agg(count_if(has_value).alias("_reported"))
    return counts_df.filter(col("_reported") == 0).select(*entity_cols)


def first_threshold_crossings(
    df: DataFrame,
    entity_cols: Sequence[str],
    value_col: str,
    thresholds: Sequence[int],
    date_col: str = "date",
) -> DataFrame:
    """Return the ``first_date`` on which each entity exceeds each ``threshold``, with the value on that date."""
    candidates_df = df.filter(col(value_col) > min(thresholds))
    exploded_df = candidates_df.withColumn(
        "threshold", explode(lit(list(thresholds)).cast("array<bigint>"))
    )
    return (
        exploded_df.filter(col(value_col) > col("threshold"))
        .groupBy(*entity_cols, "threshold")
        .agg(
            F.min(date_col).alias("first_date"),
            min_by(value_col, date_col).alias(value_col),
        )
    )
