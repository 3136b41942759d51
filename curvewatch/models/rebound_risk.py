"""Predict which quiet runs are followed by a second wave."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    lit,
    log1p,
    max_by,
    min_by,
    try_divide,
)

from curvewatch.functions.dates import Day, day
from curvewatch.models.reports import store_model
from curvewatch.operators.series import day_range_window, cumulative_window
from curvewatch.plans.cases.waves import WAVE_COLUMNS, WaveRule
from curvewatch.sources.cases import LOCATION_KEY, case_series, read_cases
from curvewatch.sources.workspace import checkpoint, resolve_output_path


def build_quiet_run_examples(reports: DataFrame, rule: WaveRule) -> DataFrame:
    """Build one example per quiet run, with a ``rebounded`` label and the ``features`` available on its last day.

    The features are the logs of the run length, the cumulative total at its end, the highest daily count so far
    and the cases in the preceding week, since an outbreak that stopped abruptly tends to return.
    """
    history = case_series(reports, *WAVE_COLUMNS).withColumns(
        {
            "highest_day": F.max("new_cases").over(cumulative_window(LOCATION_KEY)),
            "week_before": F.sum("new_cases").over(
                day_range_window(LOCATION_KEY, -7, -1)
            ),
        }
    )
    aggregations = {
        "total": max_by("total_cases", "date"),
        "highest_day": F.max("highest_day"),
        "week_before": min_by("week_before", "date"),
    }
    runs = rule.quiet_runs(
        history, [expr.alias(name) for name, expr in aggregations.items()]
    )
    features = array(
        *[log1p(greatest(name, lit(0))) for name in ("length", *aggregations)]
    )
    return runs.select(
        "location",
        "run_end",
        rule.has_rebounded().alias("rebounded"),
        features.alias("features"),
    )


def rebound_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: Day = "2020-07-01",
    score_to: Day = "2020-08-06",
) -> DataFrame:
    """Predict the second-wave ``risk`` of each quiet run that ends in the scoring period, using logistic regression.

    The model is trained on runs whose outcome was known before that period. It is stored in
    ``rebound_risk`` with its mean squared error and that of a baseline predicting the training base rate.
    If the training set does not contain both classes, every run gets the Laplace-smoothed base rate.
    """
    rule = WaveRule()
    examples = checkpoint(build_quiet_run_examples(read_cases(spark, data_dir), rule))
    label = col("rebounded").cast("double")
    examples = examples.withColumns(
        {"vector": array_to_vector("features"), "label": label}
    )
    training = examples.filter(date_add("run_end", rule.days) < day(score_from))
    scoring = examples.filter(col("run_end").between(day(score_from), day(score_to)))
    n_runs, n_rebounds = training.agg(count("*"), count_if("rebounded")).first()
    if 0 < n_rebounds < n_runs:
        model = LogisticRegression(featuresCol="vector", regParam=0.01, tol=1e-4).fit(
            training
        )
        scored = scoring.withColumn("risk", _predict_probability(model))
    else:
        model = None
        scored = scoring.withColumn("risk", lit((n_rebounds + 1) / (n_runs + 2)))
    base_rate = try_divide(lit(n_rebounds), lit(n_runs))
    metrics = scored.agg(
        lit(n_runs).alias("n_trained"),
        count("*").alias("n_tested"),
        avg(F.pow(col("risk") - col("label"), 2)).alias("model_error"),
        avg(F.pow(base_rate - col("label"), 2)).alias("constant_share_error"),
    )
    store_model(model, metrics, resolve_output_path(spark, output_dir, "rebound_risk"))
    return scored.select("location", "run_end", "rebounded", "risk")


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the predicted probability as a column expression.

    ``model.transform`` would serialise the session to the tasks, which fails in Spark 4.1 once the session
    has observed metrics.
    """
    terms = [
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
