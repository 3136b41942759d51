"""Operators for date intervals with inclusive ``date_start`` and ``date_end`` columns.

Only ``expand_intervals`` produces a row per day. The others work on the endpoints, so their cost does not
depend on interval length or on how many intervals overlap. They require ``date_start <= date_end``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from curvewatch.functions.dates import FIRST_DAY, LAST_DAY, day
from curvewatch.operators.ranking import filter_max_with_ties
from curvewatch.operators.reshape import union_by_name
from curvewatch.operators.series import (
    distinct_by_entity,
    date_ordered_window,
    cumulative_window,
)
from curvewatch.operators.skew import salted_join

START = "date_start"
END = "date_end"
# Target number of one key's intervals per task, assuming each is compared with a few years of dates.
INTERVALS_PER_TASK = 20_000


def interval_length_days() -> Column:
    """Return the number of days in an interval, including both endpoints."""
    return datediff(END, START) + 1


def rename_to_period_columns(intervals: DataFrame) -> DataFrame:
    """Rename the endpoints to ``start_date`` and ``end_date``, as used in reports on derived periods."""
    return intervals.withColumnsRenamed({START: "start_date", END: "end_date"})


def expand_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``date``. Intervals that end before they start are dropped."""
    epoch_days = sequence(unix_date(col(START)), unix_date(col(END)))
    exploded = intervals.filter(col(START) <= col(END)).withColumn(
        "date", explode(epoch_days)
    )
    return exploded.withColumn("date", date_from_unix_date("date"))


def merge_intervals_within_gap(
    intervals: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column] = (),
    max_gap: Column | int = 1,
    start_col: str = START,
    end_col: str = END,
) -> DataFrame:
    """Merge each interval with earlier ones of the same key if it starts at most ``max_gap`` after they end.

    A single task sorts each key's intervals, so pre-aggregate them to a bounded number, as ``merge_intervals`` does.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", col(start_col) > previous_max_end + max_gap
    )
    islands = flagged.withColumn("_chain", count_if("_opens").over(window))
    periods = islands.groupBy(*keys, "_chain").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggregates
    )
    return periods.drop("_chain")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals; ``n_intervals`` counts the input rows in each period.

    Intervals with the same start are pre-aggregated before the shuffle, leaving at most one row per key and day.
    """
    per_start = intervals.groupBy(*keys, START).agg(
        F.max(END).alias(END), count("*").alias("n_intervals")
    )
    return merge_intervals_within_gap(
        per_start, keys, [F.sum("n_intervals").alias("n_intervals")]
    )


def to_boundary_events(
    intervals: DataFrame, keys: Sequence[str], delta_col: str = "change"
) -> DataFrame:
    """Emit two events per interval: +1 on its start ``date`` and -1 on the day after its end.

    The running sum of ``delta_col`` is the number of active intervals.
    """
    start_event = struct(col(START).alias("date"), lit(1).alias(delta_col))
    end_event = struct(date_add(END, 1).alias("date"), lit(-1).alias(delta_col))
    return intervals.select(*keys, inline(array(start_event, end_event)))


def sum_boundary_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum boundary events to at most one non-zero change per key and date, which makes them safe to join."""
    return (
        events.groupBy(*keys, "date")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )


def active_periods(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert raw or summed boundary events to maximal periods with a constant interval count ``n_active`` > 0."""
    periods = sum_boundary_events(events, keys).select(
        *keys,
        col("date").alias(START),
        date_sub(lead("date").over(date_ordered_window(keys)), 1).alias(END),
        F.sum("change").over(cumulative_window(keys)).alias("n_active"),
    )
    return periods.filter(col("n_active") > 0)


def peak_periods(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``active_periods`` with the most active intervals, including ties."""
    return filter_max_with_ties(active_periods(events, keys), "n_active", keys)


def peak_days(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's dates with the most active intervals. To count entities, merge their intervals first."""
    return expand_intervals(
        peak_periods(to_boundary_events(intervals, keys), keys)
    ).select(*keys, "date", "n_active")


def join_days_to_periods(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Range-join ``days`` to the periods of the same key that contain them. The calendar bounds the days per key.

    Periods of ``hot`` keys (from ``find_hot_keys``) are salted across several tasks.
    """
    return salted_join(periods, days, keys, hot).filter(
        col(date_col).between(col(START), col(END))
    )


def overlapping_pairs(
    periods: DataFrame,
    keys: Sequence[str],
    label_col: str,
    bin_days: int = 32,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Return ``shared_days`` for each key's overlapping period pairs, with ``<label_col>_a`` < ``<label_col>_b``.

    Periods with the same label must not overlap. Two periods overlap if one starts inside the other, so
    each start is joined only to the periods that intersect its bin of ``bin_days`` days. The cost scales
    with the number of overlaps instead of quadratically with the number of periods.
    """
    first_bin, last_bin = (
        floor(unix_date(col(name)) / bin_days) for name in (START, END)
    )
    period = struct(START, label_col, END)
    start_bins = periods.select(*keys, first_bin.alias("_bin"), period.alias("later"))
    span_bins = periods.select(
        *keys,
        explode(sequence(first_bin, last_bin)).alias("_bin"),
        period.alias("earlier"),
    )
    earlier, later = col("earlier"), col("later")
    pairs = salted_join(start_bins, span_bins, [*keys, "_bin"], hot)
    return pairs.filter((earlier < later) & (later[START] <= earlier[END])).select(
        *keys,
        least(earlier[label_col], later[label_col]).alias(f"{label_col}_a"),
        greatest(earlier[label_col], later[label_col]).alias(f"{label_col}_b"),
        (datediff(least(earlier[END], later[END]), later[START]) + 1).alias(
            "shared_days"
        ),
    )


def split_at_boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's full calendar into disjoint segments at every interval boundary."""
    boundaries = intervals.select(
        *keys, explode(array(day(FIRST_DAY), col(START), date_add(END, 1))).alias(START)
    )
    next_start = lead(START).over(date_ordered_window(keys, START))
    return distinct_by_entity(boundaries, keys).withColumn(
        END, coalesce(date_sub(next_start, 1), day(LAST_DAY))
    )


def add_range_sums(
    intervals: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of integer ``measures`` over the ``days`` of the same key that fall within each interval.

    ``days`` must have one row per key and date; exact duplicates count once. A range join would pair every
    day with every interval of its key, so this uses prefix sums: the running total at the interval's end
    minus the total before its start. A sum over no values is 0.
    """
    day_before_start = date_sub(START, 1)
    lookup_dates = intervals.select(
        *keys,
        explode(array(day_before_start, col(END))).alias("date"),
        lit(True).alias("_asked"),
    )
    daily_values = days.select(
        *keys, "date", *[measure.alias(name) for name, measure in measures.items()]
    )
    totals = struct(
        *[
            coalesce(F.sum(name).over(date_ordered_window(keys)), lit(0)).alias(name)
            for name in measures
        ]
    )
    timeline = distinct_by_entity(
        union_by_name(daily_values, lookup_dates), keys
    ).withColumn("_totals", totals)
    prefix_sums = timeline.filter("_asked").select(*keys, "date", "_totals")
    with_totals = (
        intervals.withColumn("_eve", day_before_start)
        .join(prefix_sums.toDF(*keys, "_eve", "_before"), [*keys, "_eve"])
        .join(prefix_sums.toDF(*keys, END, "_through"), [*keys, END])
    )
    range_sums = [
        (col("_through")[name] - col("_before")[name]).alias(name) for name in measures
    ]
    return with_totals.select(*intervals.columns, *range_sums)
