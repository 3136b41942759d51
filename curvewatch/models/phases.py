"""Label every day of every case curve as quiet, growing, peaking or declining."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    tanh,
    when,
)

from curvewatch.operators.hidden_states import (
    HiddenMarkovModel,
    fit_hidden_states,
    label_hidden_states,
)
from curvewatch.operators.series import day_range_window, collect_series
from curvewatch.sources.cases import LOCATION_KEY, case_series, read_cases
from curvewatch.sources.stored import store
from curvewatch.sources.workspace import checkpoint

FEATURES = ("level", "growth")

# Initial parameters for the four states: low and flat, rising, high and flat, falling. Each lasts about three weeks.
_INITIAL_MODEL = HiddenMarkovModel(
    initial=np.full(4, 0.25),
    transitions=0.94 * np.eye(4) + 0.015,
    means=np.array([[0.03, 0.0], [0.35, 0.5], [0.85, 0.0], [0.35, -0.3]]),
    variances=np.array([[0.05, 0.15], [0.25, 0.3], [0.15, 0.15], [0.2, 0.25]]) ** 2,
)
# Without a variance floor, the quiet state would collapse onto the days with exactly zero cases.
_MIN_VARIANCES = np.array([0.05, 0.15]) ** 2
# Daily pseudocount added to both sides of every ratio, so that a few cases do not register as a surge or a peak.
_BACKGROUND_CASES = 2


def build_curve_features(reports: DataFrame) -> DataFrame:
    """Compute ``level`` (cases as a fraction of the location's peak) and ``growth`` for each location and day.

    Both use 7-day geometric means to smooth day-of-week effects and dampen backlog spikes. Growth is the
    log ratio of the following week to the previous week, bounded between -1 and 1 with tanh.
    """
    log_cases = when(col("new_cases") >= 0, log(col("new_cases") + _BACKGROUND_CASES))
    daily_cases = case_series(reports, "new_cases").withColumn("log_cases", log_cases)
    trailing_avg, centred_avg, leading_avg = (
        avg("log_cases").over(day_range_window(LOCATION_KEY, start, end))
        for start, end in ((-7, -1), (-3, 3), (1, 7))
    )
    geo_mean = coalesce(
        exp(coalesce(centred_avg, trailing_avg, leading_avg)), lit(_BACKGROUND_CASES)
    )
    smoothed = daily_cases.withColumns(
        {
            "usual": geo_mean,
            "growth": coalesce(tanh(leading_avg - trailing_avg), lit(0.0)),
        }
    )
    level = (col("usual") - _BACKGROUND_CASES) / F.max("usual").over(
        Window.partitionBy("location")
    )
    return smoothed.select(
        "location", "date", greatest(level, lit(0.0)).alias("level"), "growth"
    )


def infer_phase_names(model: HiddenMarkovModel) -> list[str]:
    """Name the four states from their fitted means: lowest and highest growth first, then the other two by level."""
    mean_levels, mean_growths = model.means.T
    declining, *steady, growing = np.argsort(mean_growths).tolist()
    quiet, peaking = sorted(steady, key=lambda state: mean_levels[state])
    names = {
        quiet: "quiet",
        growing: "growing",
        peaking: "peaking",
        declining: "declining",
    }
    return [names[state] for state in sorted(names)]


def wave_phase_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ``phase``, its ``probability`` and the features for each location and reported day.

    A single hidden Markov model is fitted to all curves, so phases are comparable across locations and robust
    to daily noise. Its parameters and a ``converged`` flag are stored in ``wave_phase_model``.
    The labels are retrospective: they also depend on later days.
    """
    curves = checkpoint(
        collect_series(build_curve_features(read_cases(spark, data_dir)), LOCATION_KEY)
    )
    model, converged = fit_hidden_states(
        curves, FEATURES, _INITIAL_MODEL, _MIN_VARIANCES
    )
    names = infer_phase_names(model)
    parameters = {"state": range(len(names)), "phase": names} | {
        k: v.tolist() for k, v in model._asdict().items()
    }
    parameters_df = spark.createDataFrame(pa.table(parameters)).withColumn(
        "converged", lit(converged)
    )
    store(parameters_df, output_dir, "wave_phase_model", "json")
    labels = label_hidden_states(curves, FEATURES, model)
    return labels.select(
        "location",
        "date",
        lit(names)[col("state")].alias("phase"),
        "probability",
        *FEATURES
    )
