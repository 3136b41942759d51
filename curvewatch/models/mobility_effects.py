"""Linear models of mobility: a daily index adjusted for reporting coverage, and the effects of measures."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from curvewatch.functions.dates import Day
from curvewatch.operators.intervals import (
    INTERVALS_PER_TASK,
    START,
    split_at_boundaries,
    join_days_to_periods,
    merge_intervals,
    add_range_sums,
)
from curvewatch.operators.least_squares import (
    MAX_DENSE_UNKNOWNS,
    conjugate_gradients,
    build_gram_operator,
)
from curvewatch.operators.skew import find_hot_keys
from curvewatch.sources.measures import (
    COUNTRY_MEASURE_KEY,
    DEFAULT_END_DATE,
    measure_intervals,
    read_measures,
)
from curvewatch.sources.mobility import (
    AREA_KEY,
    AREA_DAY_KEY,
    daily_totals,
    read_mobility,
    valid_national_category_rows,
    valid_category_rows,
)
from curvewatch.sources.workspace import checkpoint

# Convergence tolerance for each equation's residual, relative to the magnitude of its terms.
_RELATIVE_TOLERANCE = 1e-13


def adjusted_mobility_index(
    spark: SparkSession,
    data_dir: str,
    category: str = "workplaces",
    max_dense: int = MAX_DENSE_UNKNOWNS,
) -> DataFrame:
    """Compute a global daily mobility index, adjusting the raw mean for which areas reported each day.

    Fits a two-way fixed effects model (area + day) by least squares. Given the day effects, an area's effect is
    its mean residual. Substituting that leaves one equation per day, regardless of the number of areas.
    Area effects average 0 within each connected component of areas linked by shared days.
    """
    area_days = (
        valid_category_rows(read_mobility(spark, data_dir), category)
        .groupBy(*AREA_DAY_KEY)
        .agg(count("*").alias("n"), F.sum("value").alias("total"))
    )
    areas = area_days.groupBy(*AREA_KEY).agg(
        collect_list(struct("date", "n", "total")).alias("days"),
        (1 / F.sum("n")).alias("weight"),
        (F.sum("total") / F.sum("n")).alias("area_mean"),
    )
    # Checkpoint primitive arrays, which take much less space than one array of structs.
    areas = checkpoint(
        areas.select("weight", "area_mean", "days.date", "days.n", "days.total")
    )
    areas = areas.select(
        "weight", "area_mean", arrays_zip("date", "n", "total").alias("days")
    )
    share = col("n") * col("weight")
    # Safe to collect to the driver: there is only one row per day.
    daily_stats = (
        areas.select("weight", "area_mean", inline("days"))
        .groupBy("date")
        .agg(
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("raw_mean"),
            F.sum(col("total") - col("n") * col("area_mean")).alias("excess"),
            F.sum(share).alias("share"),
            (F.sum(share * col("area_mean")) / F.sum(share)).alias("typical_mean"),
        )
        .toArrow()
    )
    entries = arrays_zip(
        col("days.date").alias("unknown"), col("days.n").alias("value")
    )
    day_effects = (
        _solve_day_effects(areas.withColumn("entries", entries), daily_stats, max_dense)
        if daily_stats.num_rows
        else np.zeros(0)
    )
    index = daily_stats.select(["date", "n_values", "raw_mean"]).append_column(
        "adjusted", pa.array(day_effects)
    )
    return spark.createDataFrame(index.sort_by("date"))


def _solve_day_effects(areas: DataFrame, days: pa.Table, max_dense: int) -> np.ndarray:
    n_values, raw_mean, excess, share, initial_guess = (
        days[name].to_numpy()
        for name in ("n_values", "raw_mean", "excess", "share", "typical_mean")
    )
    apply_gram = build_gram_operator(areas, days["date"].combine_chunks(), max_dense)
    tolerance = (
        _RELATIVE_TOLERANCE
        * n_values
        * max(1.0, np.abs(raw_mean).max(), np.abs(initial_guess).max())
    )
    # At ``initial_guess`` the area effects of each connected component sum to 0, and preconditioning by ``share``
    # preserves that invariant, so the components never have to be computed.
    return conjugate_gradients(
        lambda x: n_values * x - apply_gram(x), excess, share, initial_guess, tolerance
    )


def measure_mobility_effects(
    spark: SparkSession,
    data_dir: str,
    category: str = "workplaces",
    min_percent: float = 1,
    penalty: float = 1.0,
    open_end: Day = DEFAULT_END_DATE,
    max_dense: int = MAX_DENSE_UNKNOWNS,
) -> DataFrame:
    """Estimate the change in national mobility associated with each common measure, using ridge regression.

    A measure becomes a feature if it is active for at least ``min_percent`` of the national rows of the
    countries that have measures. The row with a null ``measure`` holds the intercept, which is not penalised.
    """
    intervals = measure_intervals(read_measures(spark, data_dir), open_end)
    periods = checkpoint(
        merge_intervals(intervals, COUNTRY_MEASURE_KEY).drop("n_intervals")
    )
    national = valid_national_category_rows(read_mobility(spark, data_dir), category)
    segments = checkpoint(_aggregate_segments(periods, national))
    schema = "measure string, n_active bigint, coefficient double"
    n_rows, total = segments.agg(F.sum("weight"), F.sum("total")).first()
    if not n_rows:
        return spark.createDataFrame([], schema)
    features = _find_common_measures(periods, segments, min_percent * n_rows / 100)
    n_active, active_total = (
        features[name].to_numpy().astype(float) for name in ("n_active", "total")
    )
    coefficients = np.zeros(features.num_rows)
    if features.num_rows:
        feature_periods = periods.join(
            spark.createDataFrame(features), "measure", "left_semi"
        )
        apply_gram = build_gram_operator(
            _with_measures(segments, feature_periods),
            features["measure"].combine_chunks(),
            max_dense,
        )
        # Centring the features and the target removes the intercept from the equations.
        coefficients = conjugate_gradients(
            lambda x: apply_gram(x) - n_active * (n_active @ x) / n_rows + penalty * x,
            target=active_total - n_active * total / n_rows,
            scale=n_active + penalty,
            start=coefficients,
            tolerance=_RELATIVE_TOLERANCE * (n_active + np.abs(active_total)),
        )
    effects = {
        "measure": pa.array([*features["measure"].to_pylist(), None], pa.string()),
        "n_active": [*features["n_active"].to_pylist(), n_rows],
        "coefficient": [*coefficients, (total - n_active @ coefficients) / n_rows],
    }
    return spark.createDataFrame(pa.table(effects), schema)


def _aggregate_segments(periods: DataFrame, national: DataFrame) -> DataFrame:
    """Aggregate the rows between consecutive changes to a country's measures, since they share the same features.

    Each segment has its start ``date``, its row count as ``weight`` and the sum of its values as ``total``.
    """
    daily_mobility = daily_totals(national, ["value"]).withColumnRenamed(
        "country_region", "country"
    )
    sum_columns = {"weight": col("n_value"), "total": col("value")}
    segments = add_range_sums(
        split_at_boundaries(periods, ["country"]),
        daily_mobility,
        ["country"],
        sum_columns,
    )
    return segments.filter(col("weight") > 0).select(
        "country", col(START).alias("date"), *sum_columns
    )


def _find_common_measures(
    periods: DataFrame, segments: DataFrame, min_rows: float
) -> pa.Table:
    """Return the measures that are active for at least ``min_rows`` rows, with the count and sum of those rows."""
    period_sums = add_range_sums(
        periods,
        segments,
        ["country"],
        {"n_active": col("weight"), "total": col("total")},
    )
    measures = period_sums.groupBy("measure").agg(
        F.sum("n_active").alias("n_active"), F.sum("total").alias("total")
    )
    return measures.filter(col("n_active") >= min_rows).toArrow().sort_by("measure")


def _with_measures(segments: DataFrame, periods: DataFrame) -> DataFrame:
    """Add each segment's active measures as sparse ``entries``, dropping segments that match no period."""
    entries = collect_list(
        struct(col("measure").alias("unknown"), lit(1).alias("value"))
    ).alias("entries")
    hot_keys = find_hot_keys(periods, ["country"], INTERVALS_PER_TASK)
    return (
        join_days_to_periods(segments, periods, ["country"], hot=hot_keys)
        .groupBy(*segments.columns)
        .agg(entries)
    )
