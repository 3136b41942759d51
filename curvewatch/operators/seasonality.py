"""Classical additive decomposition of daily time series with weekly seasonality."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, weekday, when

from curvewatch.operators.reshape import stack
from curvewatch.operators.series import day_range_window

_DAYS_PER_WEEK = 7
# Floating-point tolerance: the difference between equal means may not be exactly zero.
_EPSILON = 1e-9


def decompose_weekly(
    daily_df: DataFrame,
    entity_cols: Sequence[str],
    values: Sequence[str],
    label_col: str,
    date_col: str = "date",
) -> DataFrame:
    """Decompose each non-null value into trend, weekday effect and remainder. Expects one row per entity and day.

    ``trend`` is the centred 7-day moving average and requires all seven values. ``weekday_effect`` is a weekday's
    mean detrended value minus the average of the seven weekday means, and requires all seven means.
    All series are computed in wide format in one shuffle, then unpivoted with their names in ``label_col``.
    """

    def build_temp_cols(
        prefix: str, build_expr: Callable[[str], Column]
    ) -> dict[str, Column]:
        return {f"_{prefix}_{name}": build_expr(name) for name in values}

    def get_temp_col(prefix: str, name: str) -> Column:
        return col(f"_{prefix}_{name}")

    def full_week_mean(value: Column, window: WindowSpec) -> Column:
        return when(
            count(value).over(window) == _DAYS_PER_WEEK, avg(value).over(window)
        )

    week_window = day_range_window(
        entity_cols, -(_DAYS_PER_WEEK // 2), _DAYS_PER_WEEK // 2, date_col
    )
    entity_window = Window.partitionBy(*entity_cols)
    weekday_window = Window.partitionBy(*entity_cols, weekday(date_col))
    trend_df = daily_df.withColumns(
        build_temp_cols("trend", lambda name: full_week_mean(col(name), week_window))
    )
    seasonal_df = trend_df.withColumns(
        build_temp_cols(
            "swing",
            lambda name: avg(col(name) - get_temp_col("trend", name)).over(
                weekday_window
            ),
        )
        | {"_is_first": col(date_col) == F.min(date_col).over(weekday_window)}
    )
    seasonal_means = build_temp_cols(
        "level",
        lambda name: full_week_mean(
            when(col("_is_first"), get_temp_col("swing", name)), entity_window
        ),
    )

    def build_components(value_col: str) -> dict[str, Column]:
        observed = col(value_col)
        trend = get_temp_col("trend", value_col)
        effect = get_temp_col("swing", value_col) - get_temp_col("level", value_col)
        components = {
            "observed": observed,
            "trend": trend,
            "weekday_effect": effect,
            "remainder": observed - trend - effect,
        }
        return {
            name: when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
            for name, value in components.items()
        }

    long_df = stack(
        seasonal_df.withColumns(seasonal_means),
        [*entity_cols, date_col],
        label_col,
        {name: build_components(name) for name in values},
    )
    return long_df.filter(isnotnull("observed"))
