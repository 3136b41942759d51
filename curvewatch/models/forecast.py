"""Forecast next week's cases for each location with a model trained on the history of all locations."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    max_by,
    pmod,
    tanh,
    when,
)

from curvewatch.functions.dates import Day, day
from curvewatch.models.reports import store_model
from curvewatch.sources.cases import case_series, known_case_counts, read_cases
from curvewatch.sources.workspace import checkpoint, resolve_output_path

# Epidemic dynamics change quickly, so a training example's weight halves with every week of age.
HALF_LIFE_WEEKS = 1
_MIN_WEIGHT = 1e-12


def _log_cases(cases: Column) -> Column:
    return log1p(when(cases < 0, 0).otherwise(cases))


def build_weekly_examples(reports: DataFrame, cutoff: Day) -> DataFrame:
    """Build one example per location and fully reported week up to ``cutoff``, the last day of the ``age`` 0 week.

    ``features`` are derived from that week and the previous two. ``actual`` is the following week's total, or
    null if that week is incomplete.
    """
    days_back = datediff(day(cutoff), "date")
    daily_cases = case_series(
        known_case_counts(reports).filter(col("date") <= date_add(day(cutoff), 7)),
        "new_cases",
    )
    weekly_stats = daily_cases.groupBy(
        "location", floor(days_back / 7).alias("age")
    ).agg(
        count("*").alias("n_known"),
        F.sum("new_cases").alias("cases"),
        F.sum(greatest("new_cases", lit(0))).alias("uncorrected"),
        F.max("new_cases").alias("highest_day"),
        F.sum(when(pmod(days_back, 7) < 3, col("new_cases"))).alias("last_three_days"),
        max_by("new_cases", "date").alias("last_day"),
    )

    def lag_by_weeks(value: Column, weeks_back: int) -> Column:
        return F.max(value).over(
            Window.partitionBy("location")
            .orderBy("age")
            .rangeBetween(weeks_back, weeks_back)
        )

    is_complete = col("n_known") == 7
    level = _log_cases(col("cases") * 7 / col("n_known"))
    trends = [
        coalesce(lag_by_weeks(level, weeks_back), level) - level
        for weeks_back in (1, 2)
    ]
    alternative_totals = [
        col("uncorrected"),
        (col("uncorrected") - col("highest_day")) * 7 / 6,
        col("last_three_days") * 7 / 3,
    ]
    features = [
        level,
        (level == 0).cast("double"),
        when(col("last_day") == 0, level).otherwise(0.0),
        # Gradual trends tend to persist while spikes revert, so also include each trend saturated with tanh.
        *trends,
        *[tanh(trend) for trend in trends],
        *[_log_cases(total) - level for total in alternative_totals],
    ]
    examples = weekly_stats.withColumns(
        {
            "features": array(*features),
            "actual": lag_by_weeks(when(is_complete, col("cases")), -1),
        }
    )
    return examples.filter(is_complete & (col("age") >= 0)).select(
        "location", "age", "cases", "actual", "features"
    )


def next_week_case_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: Day = "2020-08-06",
) -> DataFrame:
    """Forecast the week after ``cutoff`` for every location that reported all seven days up to it.

    A single ridge regression across all locations predicts the week-over-week change in log cases, trained only
    on data up to ``cutoff``. It is stored in ``case_forecast`` with its error and that of a naive baseline that
    repeats the last week. Falls back to that baseline if there are no two consecutive complete weeks to train on.
    """
    examples = checkpoint(build_weekly_examples(read_cases(spark, data_dir), cutoff))
    examples = examples.withColumn("features", array_to_vector("features"))
    log_change = _log_cases(col("actual")) - _log_cases(col("cases"))
    training = examples.filter(
        (col("age") > 0) & col("actual").isNotNull()
    ).withColumns(
        {
            "label": log_change,
            "weight": F.pow(0.5, col("age") / HALF_LIFE_WEEKS) + _MIN_WEIGHT,
        }
    )
    latest = examples.filter(col("age") == 0)
    if training.isEmpty():
        model = None
        predictions = latest.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(
            solver="normal", regParam=0.01, weightCol="weight"
        ).fit(training)
        predictions = model.transform(latest)
    forecast = expm1(greatest(_log_cases(col("cases")) + col("prediction"), lit(0.0)))
    result = predictions.select(
        "location",
        col("cases").alias("last_week"),
        "actual",
        forecast.alias("forecast"),
    )
    errors = [
        avg(F.pow(_log_cases(col(name)) - _log_cases(col("actual")), 2)).alias(
            f"{name}_error"
        )
        for name in ("forecast", "last_week")
    ]
    metrics = result.agg(count("actual").alias("n_tested"), *errors)
    store_model(model, metrics, resolve_output_path(spark, output_dir, "case_forecast"))
    return result
