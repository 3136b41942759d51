"""Redistribute cases reported on the wrong day to the earlier days on which they probably occurred."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    product,
    when,
)

from curvewatch.operators.series import date_ordered_window, cumulative_window
from curvewatch.plans.cases.quality import SpikeRule
from curvewatch.sources.cases import (
    CASE_KEY,
    LOCATION_KEY,
    case_series,
    known_case_counts,
    read_cases,
)
from curvewatch.sources.stored import store


def redistribute_backlogs(series_df: DataFrame, cap: Column) -> DataFrame:
    """Clip each daily count to between 0 and ``cap``, and redistribute the difference over earlier days.

    Redistribution is proportional, so each day scales all earlier days by a single factor. The factor is derived
    from the running total, floored at zero at each step, so no iteration is needed: ``adjusted_cases`` is a
    day's clipped count times the factors of all later days. ``unplaced`` is the part of a negative correction
    that earlier days could not absorb. A null ``cap`` means no upper bound.
    """
    cases = col("new_cases")
    floored_total = col("held")
    prev_total = col("held_before")
    totals_df = series_df.withColumns(
        {"level": cap, "total": F.sum(cases).over(cumulative_window(LOCATION_KEY))}
    )
    floored_df = totals_df.withColumn(
        "held",
        col("total")
        - least(F.min("total").over(cumulative_window(LOCATION_KEY)), lit(0)),
    )
    lagged_df = floored_df.withColumn(
        "held_before",
        lag(floored_total, default=0).over(date_ordered_window(LOCATION_KEY)),
    )
    clipped_cases = greatest(
        coalesce(when(prev_total > 0, least("level", cases)), cases), lit(0.0)
    )
    scale_factor = when(prev_total > 0, (floored_total - clipped_cases) / prev_total)
    later_days_window = (
        Window.partitionBy(*LOCATION_KEY)
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return lagged_df.select(
        *CASE_KEY,
        cases,
        (
            clipped_cases
            * coalesce(product(scale_factor).over(later_days_window), lit(1.0))
        ).alias("adjusted_cases"),
        least(prev_total + cases, lit(0)).alias("unplaced"),
    )


def redistribute_case_backlogs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = SpikeRule.days,
    min_neighbours: int = SpikeRule.min_neighbours,
    above: int = SpikeRule.above,
    factor: float = SpikeRule.factor,
) -> DataFrame:
    """Write the known daily counts to ``adjusted_cases``, redistributing spikes and corrections over earlier days.

    Days flagged by ``case_spikes`` are capped at their baseline, and negative counts are set to 0. Adjusted counts
    are never negative, and each location's total is preserved once ``unplaced`` is included.
    """
    series_df = case_series(known_case_counts(read_cases(spark, data_dir)), "new_cases")
    flagged_df = SpikeRule(days, min_neighbours, above, factor).judge(series_df)
    return store(
        redistribute_backlogs(flagged_df, when(col("is_spike"), col("usual"))),
        output_dir,
        "adjusted_cases",
    )
