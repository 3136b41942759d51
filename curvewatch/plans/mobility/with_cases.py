"""Mobility analyses joined with case data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    datediff,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from curvewatch.functions.parsing import is_blank
from curvewatch.operators.reshape import union_by_name
from curvewatch.operators.series import day_range_window
from curvewatch.plans.cases.locations import D_DAY_CASES, d_days
from curvewatch.sources.cases import known_case_counts, read_cases
from curvewatch.sources.mobility import (
    COUNTRY_DAY_KEY,
    EVERYDAY_CATEGORIES,
    daily_totals,
    is_national,
    mobility_rows,
    national_rows,
    read_mobility,
    valid_category_rows,
)


def mobility_after_threshold(
    spark: SparkSession,
    data_dir: str,
    country: str = "Indonesia",
    above: int = D_DAY_CASES,
) -> DataFrame:
    """Return a country's mobility rows with no sub-region for days when total cases exceeded ``above``, by date.

    The threshold is checked per day, because a corrected total can fall back below it.
    """
    cases_df = read_cases(spark, data_dir).filter(
        (col("location") == country) & (col("total_cases") > above)
    )
    raw_df = read_mobility(spark, data_dir).filter(
        (col("country_region") == country) & is_blank(col("sub_region_1"))
    )
    # Safe to broadcast: there is at most one row per calendar day.
    filtered_df = raw_df.join(
        broadcast(cases_df.select("date").distinct()), "date", "left_semi"
    )
    typed_df = mobility_rows(filtered_df, EVERYDAY_CATEGORIES)
    return typed_df.select("date", "country_region", *EVERYDAY_CATEGORIES).orderBy(
        "date"
    )


def mobility_around_dday(
    spark: SparkSession, data_dir: str, above: int = D_DAY_CASES
) -> DataFrame:
    """Average national mobility across countries, grouped by days since each first exceeded ``above`` cases."""
    d_days_df = d_days(spark, data_dir, above).select(
        col("location").alias("country_region"), "first_date"
    )
    daily_df = daily_totals(
        national_rows(read_mobility(spark, data_dir), EVERYDAY_CATEGORIES),
        EVERYDAY_CATEGORIES,
    )
    aligned_df = daily_df.join(d_days_df, "country_region").withColumn(
        "days_since", datediff("date", "first_date")
    )
    means = [
        try_divide(F.sum(category), F.sum(f"n_{category}")).alias(category)
        for category in EVERYDAY_CATEGORIES
    ]
    return aligned_df.groupBy("days_since").agg(count("*").alias("n_countries"), *means)


def mobility_case_lag_correlation(
    spark: SparkSession,
    data_dir: str,
    category: str = "retail_and_recreation",
    lags: Sequence[int] = (0, 7, 14, 21, 28),
) -> DataFrame:
    """Compute the Pearson correlation of national mobility with later new cases, per country and lag in days.

    The correlation is null if there are fewer than three pairs of days or either series is constant.
    """
    national_df = valid_category_rows(
        read_mobility(spark, data_dir).filter(is_national()), category
    )
    cases_df = known_case_counts(read_cases(spark, data_dir)).withColumnRenamed(
        "location", "country_region"
    )
    # Union both series so that each lag is a window lookup, which avoids a shuffle per lag.
    daily_df = (
        union_by_name(national_df, cases_df)
        .groupBy(*COUNTRY_DAY_KEY)
        .agg(avg("value").alias("mobility"), F.max("new_cases").alias("new_cases"))
    )
    leads = {
        lag: F.max("new_cases").over(day_range_window(["country_region"], lag, lag))
        for lag in lags
    }
    lagged = array(
        *[
            struct(lit(lag).alias("lag_days"), cases.alias("cases"))
            for lag, cases in leads.items()
        ]
    )
    pairs_df = (
        daily_df.withColumn("lagged", lagged)
        .filter(col("mobility").isNotNull())
        .select("country_region", "mobility", inline("lagged"))
        .filter(col("cases").isNotNull())
    )
    is_defined = (
        (count("*") >= 3)
        & (F.min("mobility") < F.max("mobility"))
        & (F.min("cases") < F.max("cases"))
    )
    pearson = try_divide(
        covar_pop("mobility", "cases"), stddev_pop("mobility") * stddev_pop("cases")
    )
    return pairs_df.groupBy("country_region", "lag_days").agg(
        count("*").alias("n_pairs"), when(is_defined, pearson).alias("correlation")
    )
