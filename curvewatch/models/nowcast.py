"""Nowcast the final, fully revised values of recent daily counts using the chain-ladder method.

The delay triangle records, for each reference date, how much its counts grew from one delay to the next. Its
observed part gives a development factor per step, and a recent count is projected through its remaining steps.
Small counts grow proportionally more than large ones, and first reports less than preliminary figures, so
counts are stratified by size and preliminary status, with one triangle per *stratum*.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expm1,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_entries,
    product,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from curvewatch.functions.dates import FIRST_DAY, LAST_DAY, Day, day, utc_day
from curvewatch.models.reports import store_model
from curvewatch.operators.ranking import latest_per_key
from curvewatch.operators.series import collect_series
from curvewatch.sources.cases import CASE_KEY, clean_columns, read_cases
from curvewatch.sources.revisions import PRECEDENCE_COLUMNS, read_revisions
from curvewatch.sources.stored import store
from curvewatch.sources.workspace import checkpoint, resolve_output_path

ISSUE_DAYS = tuple(f"2020-08-{day_of_month}" for day_of_month in range(21, 29))

# Counts are bucketed by size on a log scale with this base.
_SIZE_BUCKET_RATIO = 4
# Number of observations at which a step's growth gets a credibility weight of 0.5.
_CREDIBLE_COUNTS = 10
# When imputing a missing count, a neighbouring day's weight halves with this many days of distance.
_HALF_LIFE_DAYS = 2
_STRATUM_COLUMNS = ("is_preliminary", "size")


def build_revision_history(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build a ``series`` per location and date with the original count and the latest version of each revision day."""
    dated = revisions.withColumn("since", utc_day(col("issued_at")))
    latest_per_day = latest_per_key(dated, [*CASE_KEY, "since"], PRECEDENCE_COLUMNS)
    [cases] = clean_columns("new_cases")
    revised = latest_per_day.select(
        *CASE_KEY, "since", when(~col("withdrawn"), cases).alias("new_cases")
    )
    return collect_series(
        revised.union(reports.select(*CASE_KEY, day(FIRST_DAY), cases)), CASE_KEY
    )


def build_delay_triangle(versions: DataFrame, max_delay: int) -> DataFrame:
    """Sum ``exposure`` and next-day ``gain`` by stratum, date and ``delay``, over the counts known on both days."""
    delays = versions.withColumn("delay", explode(sequence(lit(1), lit(max_delay))))
    as_of_date = date_add("date", "delay")
    steps = delays.withColumns(
        {
            "before": _count_as_of(as_of_date),
            "after": _count_as_of(date_add(as_of_date, 1)),
        }
    )
    before = col("before")
    gain = col("after") - col("before")
    return (
        steps.filter(gain.isNotNull())
        .withColumns(_assign_stratum(before))
        .groupBy(*_STRATUM_COLUMNS, "date", "delay")
        .agg(
            count("*").alias("n_counts"),
            F.sum(_exposure(before)).alias("exposure"),
            F.sum(gain).alias("gain"),
        )
    )


def fit_chain_ladder(
    triangle: DataFrame, as_of: Column, history_days: int
) -> DataFrame:
    """Estimate the remaining ``growth`` per stratum and delay for each date in the ``as_of`` array.

    Each estimate uses only the steps observed by that date.
    """
    age = datediff("as_of", "date")
    n_counts = F.sum("n_counts")
    observed = triangle.withColumn("as_of", explode(as_of)).filter(
        (col("delay") < age) & (age <= history_days)
    )
    factor = 1 + F.sum("gain") / F.sum("exposure") * n_counts / (
        n_counts + _CREDIBLE_COUNTS
    )
    steps = observed.groupBy("as_of", *_STRATUM_COLUMNS, "delay").agg(
        greatest(factor, lit(0.0)).alias("factor")
    )
    remaining_steps = steps.withColumn("delay", explode(sequence(lit(1), "delay")))
    return remaining_steps.groupBy("as_of", *_STRATUM_COLUMNS, "delay").agg(
        (product("factor") - 1).alias("growth")
    )


def nowcast_case_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Sequence[Day] = ISSUE_DAYS,
    days: int = 7,
    max_delay: int = 14,
    history_days: int = 28,
) -> DataFrame:
    """Estimate the final counts for the ``days`` before each ``as_of`` date, using only data issued by that date.

    ``reported`` is the count as of that date and ``actual`` is its latest value. A location is included if it reported
    any of those days, and missing counts are imputed from neighbouring days. ``case_nowcast`` stores the fitted
    growth rates and a report comparing the errors of ``nowcast`` and ``reported``.
    """
    issue_days = sorted({datetime.date.fromisoformat(str(value)) for value in as_of})
    if not issue_days or min(days, max_delay) < 1:
        raise ValueError("as_of needs a day, and days and max_delay must be positive")
    as_of_dates = array(*map(day, issue_days))
    start_date = date_sub(day(issue_days[0]), max(days, history_days))
    is_recent = (col("date") >= start_date) & (col("date") < day(issue_days[-1]))
    revisions = read_revisions(spark, data_dir)
    versions = checkpoint(
        build_revision_history(
            read_cases(spark, data_dir).filter(is_recent), revisions.filter(is_recent)
        )
    )
    # Skip dates before the first logged revision: their early steps are missing, leaving only atypical late ones.
    is_logged = col("date") >= revisions.agg(utc_day(F.min("issued_at"))).scalar()
    triangle = build_delay_triangle(versions.filter(is_logged), max_delay)
    path = resolve_output_path(spark, output_dir, "case_nowcast")
    growth_rates = store(
        fit_chain_ladder(triangle, as_of_dates, history_days), path, "growths"
    )

    snapshots = versions.withColumn("as_of", explode(as_of_dates)).withColumn(
        "delay", datediff("as_of", "date")
    )
    counts = {
        "reported": _count_as_of(col("as_of")),
        "actual": _count_as_of(day(LAST_DAY)),
    }
    reported = col("reported")
    snapshots = (
        snapshots.filter(col("delay").between(1, days))
        .withColumns(counts)
        .withColumns(_assign_stratum(reported))
    )
    # Safe to broadcast: there are at most 66 strata, so the table size is bounded by the parameters.
    nowcasts = snapshots.join(
        broadcast(growth_rates), ["as_of", *_STRATUM_COLUMNS, "delay"], "left"
    )
    nowcasts = nowcasts.withColumn(
        "nowcast", reported + _exposure(reported) * coalesce("growth", lit(0.0))
    )
    result = checkpoint(_fill_unreported(nowcasts, days))
    store_model(None, compute_nowcast_errors(result), path)
    return result


def compute_nowcast_errors(nowcasts: DataFrame) -> DataFrame:
    """Return one row of error metrics for ``nowcast`` and ``reported``, evaluated against the known actual counts.

    ``log_error`` is the mean squared error of ln(1 + count), treating unreported counts as 0. ``sum_error`` is the
    mean absolute error of the totals per ``as_of`` and date, over reported counts only.
    """
    estimate_cols = ("nowcast", "reported")
    actual = col("actual")
    squared_errors = {
        name: F.pow(_log_cases(coalesce(name, lit(0))) - _log_cases(actual), 2)
        for name in estimate_cols
    }
    errors = {
        name: when(isnotnull("reported"), col(name) - actual) for name in estimate_cols
    }
    daily_errors = nowcasts.groupBy("as_of", "date").agg(
        count(actual).alias("n_tested"),
        *[
            F.sum(squared_errors[name]).alias(f"{name}_squares")
            for name in estimate_cols
        ],
        *[F.abs(F.sum(errors[name])).alias(f"{name}_miss") for name in estimate_cols],
    )
    return daily_errors.agg(
        coalesce(F.sum("n_tested"), lit(0)).alias("n_tested"),
        *[
            try_divide(F.sum(f"{name}_squares"), F.sum("n_tested")).alias(
                f"{name}_log_error"
            )
            for name in estimate_cols
        ],
        *[avg(f"{name}_miss").alias(f"{name}_sum_error") for name in estimate_cols],
    )


def _fill_unreported(nowcasts: DataFrame, days: int) -> DataFrame:
    """Impute missing days with a distance-weighted mean of log nowcasts, dropping locations that have no nowcast."""
    counts = struct("reported", "actual", "nowcast")
    by_location = nowcasts.groupBy("as_of", "location").agg(
        map_from_entries(collect_list(struct("delay", counts))).alias("cells"),
        count("nowcast").alias("n_known"),
    )
    all_days = by_location.filter(col("n_known") > 0).withColumn(
        "delay", explode(sequence(lit(1), lit(days)))
    )
    weighted_sum = lit(0.0)
    total_weight = lit(0.0)
    for delay in range(1, days + 1):
        log_nowcast = _log_cases(col("cells")[delay]["nowcast"])
        weight = when(
            log_nowcast.isNotNull(),
            F.pow(0.5, F.abs(col("delay") - delay) / _HALF_LIFE_DAYS),
        ).otherwise(0.0)
        weighted_sum = weighted_sum + coalesce(weight * log_nowcast, lit(0.0))
        total_weight = total_weight + weight
    current = col("cells")[col("delay")]
    return all_days.select(
        "as_of",
        "location",
        date_sub("as_of", "delay").alias("date"),
        *[current[name].alias(name) for name in ("reported", "actual")],
        coalesce(current["nowcast"], expm1(weighted_sum / total_weight)).alias(
            "nowcast"
        ),
    )


def _count_as_of(date: Column) -> Column:
    known_versions = F.filter("series", lambda version: version["since"] <= date)
    return try_element_at(known_versions, lit(-1))["new_cases"]


def _exposure(cases: Column) -> Column:
    """Return the base that growth rates apply to. Adding 1 allows a zero count to grow."""
    return F.abs(cases.cast("double")) + 1


def _assign_stratum(cases: Column) -> dict[str, Column]:
    size_bucket = ceil(log(float(_SIZE_BUCKET_RATIO), _exposure(cases)))
    return {
        "is_preliminary": col("series")[0]["since"] > day(FIRST_DAY),
        "size": size_bucket,
    }


def _log_cases(cases: Column) -> Column:
    return log1p(when(cases < 0, 0).otherwise(cases))
