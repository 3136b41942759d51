"""Per-capita case rates and reproduction number estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    when,
)

from curvewatch.functions.dates import week_number, week_start
from curvewatch.functions.distributions import gamma_quantile
from curvewatch.operators.ordering import add_exclusive_prefix_sums
from curvewatch.operators.ranking import latest_per_key
from curvewatch.operators.reshape import union_by_name
from curvewatch.operators.series import day_range_window, date_ordered_window
from curvewatch.operators.skew import find_hot_keys, salted_join
from curvewatch.sources.cases import (
    CASE_KEY,
    LOCATION_KEY,
    case_series,
    known_case_counts,
    read_cases,
)
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import POPULATION_ESTIMATES
from curvewatch.sources.workspace import checkpoint

# Relative infectiousness 1 to 14 days after a case is reported: a gamma curve with a mean of five days.
INFECTIOUSNESS_WEIGHTS = tuple(lag**3 * math.exp(-0.8 * lag) for lag in range(1, 15))
# Gamma prior for the reproduction number, with mean and standard deviation both equal to 5.
PRIOR_SHAPE, PRIOR_RATE = 1, 0.2


def cases_per_capita(
    spark: SparkSession,
    data_dir: str,
    max_year: int = 2020,
    locations_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute weekly new cases per 100,000 people and rank the locations with counts for all seven days.

    Uses the latest positive population estimate up to ``max_year``. Equal rates share a rank. Ranks come
    from prefix sums over the distinct rates, since a window would sort a whole week in one task. A rate
    shared by more than ``locations_per_task`` locations, usually 0, is a hot key and is salted in the rank join.
    """
    estimates = read_dataset(spark, data_dir, POPULATION_ESTIMATES)
    valid_estimates = estimates.filter(
        (col("population") > 0) & (col("year") <= max_year)
    )
    populations = latest_per_key(
        valid_estimates, LOCATION_KEY, ["year", "estimate_id"]
    ).select("location", "population")
    weekly_rates = checkpoint(
        case_series(read_cases(spark, data_dir), "new_cases")
        .groupBy("location", week_start(week_number(col("date"))).alias("week_start"))
        .agg(
            count("new_cases").cast("int").alias("n_known"),
            F.sum("new_cases").alias("new_cases"),
        )
        .join(populations, "location", "left")
        .withColumn("cases_per_100k", 100_000.0 * col("new_cases") / col("population"))
    )
    is_rankable = (col("n_known") == 7) & isnotnull("cases_per_100k")
    rate_key = ["week_start", "cases_per_100k"]
    rate_counts = weekly_rates.filter(is_rankable).groupBy(rate_key).count()
    prefix_sums = add_exclusive_prefix_sums(
        rate_counts, ["week_start", desc("cases_per_100k")], {"ahead": col("count")}
    )
    # Safe to broadcast: there is only one row per week.
    week_offsets = broadcast(
        prefix_sums.groupBy("week_start").agg(F.min("ahead").alias("in_earlier_weeks"))
    )
    rank = (col("ahead") - col("in_earlier_weeks") + 1).cast("int").alias("rank")
    hot_keys = find_hot_keys(
        weekly_rates.filter(is_rankable), rate_key, locations_per_task
    )
    ranked = salted_join(
        weekly_rates.filter(is_rankable),
        prefix_sums.join(week_offsets, "week_start").select(*rate_key, rank),
        rate_key,
        hot_keys,
    )
    return union_by_name(weekly_rates.filter(~is_rankable), ranked)


def reproduction_numbers(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = INFECTIOUSNESS_WEIGHTS,
) -> DataFrame:
    """Estimate the reproduction number per location and day, with a 95% credible interval.

    Infection pressure is the weighted mean of the preceding days' cases, with ``weights`` starting at lag 1.
    The estimate compares a week's cases with its pressure (Cori et al., 2013) and is null if the pressure is 0.
    Days with any missing count in their lookback window are dropped. Negative corrections are clamped to 0.
    """
    if not weights or min(weights) < 0 or not sum(weights):
        raise ValueError("weights must not be negative or all zero")
    date_window = date_ordered_window(LOCATION_KEY)
    week_window = day_range_window(LOCATION_KEY, -6, 0)
    lookback_days = len(weights) + 6
    series = case_series(known_case_counts(read_cases(spark, data_dir)), "new_cases")
    infection_pressure = sum(
        F.lag("cases", lag).over(date_window) * (weight / sum(weights))
        for lag, weight in enumerate(weights, 1)
    )
    has_full_lookback = (
        datediff("date", F.lag("date", lookback_days).over(date_window))
        == lookback_days
    )
    rolling_totals = (
        series.withColumn("cases", greatest("new_cases", lit(0)))
        .withColumns({"pressure": infection_pressure, "unbroken": has_full_lookback})
        .withColumns(
            {
                "week_cases": F.sum("cases").over(week_window),
                "week_pressure": F.sum("pressure").over(week_window),
            }
        )
        .filter("unbroken")
    )
    posterior_shape = PRIOR_SHAPE + col("week_cases")
    posterior_rate = when(col("week_pressure") > 0, PRIOR_RATE + col("week_pressure"))
    return rolling_totals.select(
        *CASE_KEY,
        "week_cases",
        "week_pressure",
        (posterior_shape / posterior_rate).alias("r_mean"),
        (gamma_quantile(posterior_shape, 0.025) / posterior_rate).alias("r_low"),
        (gamma_quantile(posterior_shape, 0.975) / posterior_rate).alias("r_high"),
    )
