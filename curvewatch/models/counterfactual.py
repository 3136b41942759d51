"""Estimate the cases that countries would have had without a measure, using synthetic control.

Countries that adopt the measure in the same week form a cohort. Its donor pool is every country that remains
untreated for the whole horizon. Each adopter's synthetic control is the weighted combination of donors that best
matches its pre-treatment case trajectory and mobility, and that control's post-treatment cases are the estimate.
The estimate is observational: it is confounded by other measures adopted at the same time.

The weights sum to 1, carry a ridge penalty and may be negative (Ben-Michael, Feller and Rothstein, 2021).
Given the donors' centred covariates D and outcomes Y, an adopter with centred covariates t gets the weights
1/n + D (D'D + penalty)^-1 t. The estimate therefore needs only each cohort's means, D'D and D'Y, so every donor
contributes without a pairwise join between donors and adopters.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    date_add,
    datediff,
    expm1,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    regr_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from curvewatch.functions.dates import LAST_DAY, week_number, week_start
from curvewatch.operators.intervals import END, START, merge_intervals
from curvewatch.sources.cases import (
    case_series,
    has_continent,
    known_case_counts,
    read_cases,
)
from curvewatch.sources.measures import (
    MASKS_MANDATORY,
    measure_intervals,
    read_measures,
)
from curvewatch.sources.mobility import is_national, read_mobility, valid_category_rows
from curvewatch.sources.workspace import checkpoint

# A week is included if most of its days have data; its sum is then scaled up to seven days.
MIN_KNOWN_DAYS = 4
# When matching, this many percentage points of mobility are equivalent to a factor of e in one week's cases.
MOBILITY_SCALE = 100.0
# A small ridge penalty spreads the weight over similar donors, which averages out their noise.
WEIGHT_PENALTY = 0.5


def build_weekly_panel(reports: DataFrame, mobility: DataFrame) -> DataFrame:
    """Aggregate ``cases`` and mean national workplace ``mobility`` (nullable) by ``country`` and ``week``."""
    week = week_number(col("date")).alias("week")
    valid_reports = known_case_counts(reports).filter(
        has_continent() & (col("new_cases") >= 0)
    )
    weekly_cases = (
        case_series(valid_reports, "new_cases")
        .groupBy(col("location").alias("country"), week)
        .agg(
            when(
                count("*") >= MIN_KNOWN_DAYS, 7 * F.sum("new_cases") / count("*")
            ).alias("cases")
        )
    )
    national = valid_category_rows(mobility.filter(is_national()), "workplaces")
    weekly_mobility = national.groupBy(
        col("country_region").alias("country"), week
    ).agg(avg("value").alias("mobility"))
    return weekly_cases.filter(col("cases").isNotNull()).join(
        weekly_mobility, ["country", "week"], "left"
    )


def get_first_adoptions(measures: DataFrame, measure: str) -> DataFrame:
    """Return the first period of ``measure`` (``adopted`` to ``last_day``) for each country in ``measures``.

    Both dates are null if there is no valid interval. ``listed`` is true if the country has any record of the measure.
    """
    is_measure = col("measure") == measure
    periods = merge_intervals(
        measure_intervals(measures.filter(is_measure), open_end=LAST_DAY), ["country"]
    )
    first_periods = periods.groupBy("country").agg(
        F.min(START).alias("adopted"), F.min(END).alias("last_day")
    )
    return (
        measures.groupBy("country")
        .agg(bool_or(is_measure).alias("listed"))
        .join(first_periods, "country", "left")
    )


def select_cohort_members(
    panel: DataFrame, adoptions: DataFrame, weeks_before: int, weeks_after: int
) -> DataFrame:
    """Select the adopters and donors for each cohort ``week``.

    ``level`` is the mean of recent log cases. ``traits`` holds the log cases before that week and ``later`` those
    from that week on, both with ``level`` subtracted so that curves of different magnitudes are comparable.
    The last element of ``traits`` is mobility, which may be null.
    """
    country_window = Window.partitionBy("country").orderBy("week")
    pre_window = country_window.rangeBetween(-weeks_before, -1)
    post_window = country_window.rangeBetween(0, weeks_after - 1)
    windowed = panel.join(adoptions, "country").withColumns(
        {
            "before": collect_list(log1p("cases")).over(pre_window),
            "after": collect_list(log1p("cases")).over(post_window),
            "level": avg(log1p("cases")).over(country_window.rangeBetween(-2, -1)),
            "mobility": avg("mobility").over(pre_window) / MOBILITY_SCALE,
        }
    )
    horizon = least(
        lit(weeks_after), panel.agg(F.max("week")).scalar() - col("week") + 1
    )
    adoption_week = week_number(col("adopted"))
    is_untreated = ~col("listed") | (adoption_week >= col("week") + horizon)
    candidates = windowed.withColumn(
        "is_donor", is_untreated & (size("after") == horizon)
    )
    is_member = (size("before") == weeks_before) & (
        col("is_donor") | (adoption_week == col("week"))
    )
    pre_cases, post_cases = (
        transform(name, lambda value: value - col("level"))
        for name in ("before", "after")
    )
    covariates = concat(pre_cases, array("mobility")).alias("traits")
    return candidates.filter(is_member).select(
        "country", "week", "is_donor", "level", covariates, post_cases.alias("later")
    )


def fit_cohorts(donors: DataFrame, n_traits: int, weeks_after: int) -> DataFrame:
    """Fit a ridge regression on the donors of each cohort ``week``.

    Returns ``n_donors``, the covariate means (``centre``) and ``fits``, with one fit per post-treatment week.
    """
    variables = [
        *(get("traits", i) for i in range(n_traits)),
        *(get("later", i) for i in range(weeks_after)),
    ]
    # Null mobility is treated as the donor mean, so it adds nothing to the centred cross-products.
    cross_products = array(
        *[covar_pop("value", other) * regr_count("value", other) for other in variables]
    )
    cohort_stats = (
        donors.select(
            "*", posexplode(concat("traits", "later")).alias("index", "value")
        )
        .groupBy("week", "index")
        .agg(
            count("*").alias("n_donors"),
            avg("value").alias("mean"),
            cross_products.alias("products"),
        )
        .groupBy("week", "n_donors")
        .agg(
            sort_array(collect_list(struct("index", "mean", "products"))).alias("rows")
        )
    )
    # Safe to collect to the driver: there is only one row per week.
    cohorts = cohort_stats.select(
        "week", "n_donors", "rows.mean", "rows.products"
    ).collect()
    return donors.sparkSession.createDataFrame(
        [
            (week, n_donors, *_solve_cohort_regression(n_donors, means, sums, n_traits))
            for week, n_donors, means, sums in cohorts
        ],
        "week int, n_donors bigint, centre array<double>, "
        "fits array<struct<mean: double, slopes: array<double>, error: double>>",
    )


def _solve_cohort_regression(
    n_donors: int, means: list, gram: list, n_traits: int
) -> tuple[list, list]:
    means, gram = (np.nan_to_num(np.array(values, float)) for values in (means, gram))
    x_idx = slice(n_traits)
    y_idx = slice(n_traits, len(means))
    slopes = np.linalg.solve(
        gram[x_idx, x_idx] + WEIGHT_PENALTY * np.eye(n_traits), gram[x_idx, y_idx]
    )
    residual_gram = gram[y_idx, y_idx] - slopes.T @ (
        gram[x_idx, y_idx] + WEIGHT_PENALTY * slopes
    )
    rmse = np.sqrt(residual_gram.diagonal().clip(min=0) / n_donors)
    return means[x_idx].tolist(), list(
        zip(means[y_idx].tolist(), slopes.T.tolist(), rmse.tolist())
    )


def _predict_counterfactual_cases(fit: Column) -> Column:
    centred = zip_with(
        "traits", "centre", lambda value, mean: coalesce(value - mean, lit(0.0))
    )
    terms = zip_with(centred, fit["slopes"], lambda value, slope: value * slope)
    log_cases = aggregate(
        terms, col("level") + fit["mean"], lambda acc, term: acc + term
    )
    return when(fit.isNotNull(), expm1(greatest(log_cases, lit(0.0))))


def measure_counterfactual_cases(
    spark: SparkSession,
    data_dir: str,
    measure: str = MASKS_MANDATORY,
    weeks_before: int = 4,
    weeks_after: int = 4,
) -> DataFrame:
    """Return each adopter's actual and counterfactual weekly cases, starting from the week of adoption.

    Only weeks that end while the first mandate is active are estimated. ``placebo_error`` is the RMSE in log
    cases of the same fit on the donors, so smaller effects should be treated as noise. A country that lists the
    measure but cannot be estimated gets a single row whose ``status`` is ``no_valid_interval``,
    ``lifted_within_a_week``, ``too_few_reports`` or ``no_donors`` instead of ``estimated``.
    """
    panel = checkpoint(
        build_weekly_panel(read_cases(spark, data_dir), read_mobility(spark, data_dir))
    )
    adoptions = checkpoint(get_first_adoptions(read_measures(spark, data_dir), measure))
    members = checkpoint(
        select_cohort_members(panel, adoptions, weeks_before, weeks_after)
    )
    cohorts = broadcast(
        fit_cohorts(members.filter("is_donor"), weeks_before + 1, weeks_after)
    )
    fitted = members.filter(~col("is_donor")).join(cohorts, "week", "left")
    status = (
        when(isnull("adopted"), "no_valid_interval")
        .when(datediff("last_day", "adopted") + 1 < 7, "lifted_within_a_week")
        .when(isnull("traits"), "too_few_reports")
        .when(isnull("fits"), "no_donors")
        .otherwise("estimated")
    )
    adopters = (
        adoptions.filter("listed")
        .join(fitted, "country", "left")
        .withColumn("status", status)
    )
    n_active_weeks = week_number(date_add("last_day", 1)) - col("week")
    fits = when(col("status") == "estimated", F.slice("fits", 1, n_active_weeks))
    estimates = adopters.select(
        "*", posexplode_outer(fits).alias("weeks_since", "fit")
    ).withColumns(
        {
            "week": col("week") + col("weeks_since"),
            "counterfactual_cases": _predict_counterfactual_cases(col("fit")),
        }
    )
    return estimates.join(panel, ["country", "week"], "left").select(
        "country",
        "adopted",
        "status",
        week_start(col("week")).alias("week_start"),
        "weeks_since",
        col("cases").alias("actual_cases"),
        "counterfactual_cases",
        (col("counterfactual_cases") - col("cases")).alias("cases_averted"),
        col("fit.error").alias("placebo_error"),
        "n_donors",
    )
