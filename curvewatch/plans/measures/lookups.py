"""Common lookups and summaries for measures and their notices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    month,
    regexp_extract,
    replace,
    sort_array,
    year,
)

from curvewatch.functions.dates import LAST_DAY, Day, day, utc_today
from curvewatch.functions.parsing import parse_day
from curvewatch.operators.intervals import (
    END,
    INTERVALS_PER_TASK,
    START,
    rename_to_period_columns,
    expand_intervals,
    join_days_to_periods,
    interval_length_days,
    merge_intervals,
    peak_days,
)
from curvewatch.operators.series import date_ordered_window
from curvewatch.operators.skew import find_hot_keys
from curvewatch.plans.measures.masks import EUROPE
from curvewatch.sources.cases import case_days, filter_by_continent, read_cases
from curvewatch.sources.measures import (
    COUNTRY_MEASURE_KEY,
    has_open_end,
    explode_notice_days,
    measure_intervals,
    measure_starts,
    read_measures,
    read_notices,
)


def _read_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_intervals(read_measures(spark, data_dir))


def _read_merged_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_intervals(_read_intervals(spark, data_dir), COUNTRY_MEASURE_KEY).drop(
        "n_intervals"
    )


def _read_periods_until_lifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read merged periods, extending open-ended measures to ``LAST_DAY`` because they have not been lifted."""
    return merge_intervals(
        measure_intervals(read_measures(spark, data_dir), open_end=LAST_DAY),
        COUNTRY_MEASURE_KEY,
    )


def measures_with_codes(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = ("StayHome", "StayHomeElderly", "NightCurfew"),
) -> DataFrame:
    """Filter raw measures to the given codes, by default stay-at-home orders and curfews."""
    return read_measures(spark, data_dir).filter(col("measure").isin(*codes))


def measures_in_continent(
    spark: SparkSession, data_dir: str, continent: str = EUROPE
) -> DataFrame:
    """Filter raw measures to countries in the given continent."""
    return filter_by_continent(
        read_measures(spark, data_dir), read_cases(spark, data_dir), continent
    )


def measure_spellings(
    spark: SparkSession, data_dir: str, pattern: str = "%mask%"
) -> DataFrame:
    """Count rows for each measure code that matches a case-insensitive SQL LIKE pattern."""
    matching = read_measures(spark, data_dir).filter(col("measure").ilike(pattern))
    return matching.groupBy("measure").agg(count("*").alias("n_rows"))


def strictest_gathering_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's lowest gathering limit, parsed from codes such as ``GatheringCap50``."""
    pattern = "Cap([0-9]+)"
    cap = regexp_extract("measure", pattern, 1).try_cast("bigint")
    cap_measures = read_measures(spark, data_dir).filter(col("measure").rlike(pattern))
    return cap_measures.groupBy("country").agg(F.min(cap).alias("lowest_cap"))


def closed_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries that closed each venue type, derived by removing ``Closure`` from the measure code."""
    closures = read_measures(spark, data_dir).filter(col("measure").contains("Closure"))
    venue = replace("measure", lit("Closure"), lit("")).alias("venue")
    return closures.groupBy(venue).agg(count_distinct("country").alias("n_countries"))


def unreadable_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each raw start date that is null or not a valid ``yyyy-MM-dd`` date."""
    invalid_rows = read_measures(spark, data_dir).filter(parse_day(col(START)).isNull())
    return invalid_rows.groupBy(START).agg(count("*").alias("n_rows"))


def measures_started_in_period(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2020-04-01",
    end: Day = "2020-04-20",
) -> DataFrame:
    """Return the distinct measure starts between ``start`` and ``end``, inclusive."""
    return measure_starts(read_measures(spark, data_dir)).filter(
        col("date").between(day(start), day(end))
    )


def measure_starts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct starts per measure and month."""
    month_columns = [year("date").alias("year"), month("date").alias("month")]
    starts = measure_starts(read_measures(spark, data_dir))
    return starts.groupBy("measure", *month_columns).agg(count("*").alias("n_starts"))


def totals_at_measure_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each measure start to the country's total cases on that date, dropping starts with no report."""
    totals = case_days(read_cases(spark, data_dir), "total_cases").withColumnRenamed(
        "location", "country"
    )
    return measure_starts(read_measures(spark, data_dir)).join(
        totals, ["country", "date"]
    )


def measures_in_force_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries where each measure is active on the current UTC date, including open-ended measures."""
    has_started = parse_day(col(START)) <= utc_today()
    active = read_measures(spark, data_dir).filter(
        has_started & (has_open_end() | (parse_day(col(END)) >= utc_today()))
    )
    return active.groupBy("measure").agg(count_distinct("country").alias("n_countries"))


def measure_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date on which each measure was active in any country."""
    aggregates = [F.min(START).alias("first_date"), F.max(END).alias("last_date")]
    return _read_intervals(spark, data_dir).groupBy("measure").agg(*aggregates)


def mean_measure_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean interval length in days for each measure."""
    return (
        _read_intervals(spark, data_dir)
        .groupBy("measure")
        .agg(avg(interval_length_days()).alias("mean_days"))
    )


def peak_days_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the most active intervals worldwide for each measure, including ties."""
    return peak_days(_read_intervals(spark, data_dir), ["measure"])


def measure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each measure interval to one row per day."""
    return expand_intervals(_read_intervals(spark, data_dir)).select(
        *COUNTRY_MEASURE_KEY, "date"
    )


def numbered_measure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged periods with a chronological row ``number`` per country and measure."""
    row_number = F.row_number().over(date_ordered_window(COUNTRY_MEASURE_KEY, START))
    return rename_to_period_columns(
        _read_merged_periods(spark, data_dir).withColumn("number", row_number)
    )


def reintroduced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures that a country lifted and later reintroduced, with their period counts."""
    counts = (
        _read_periods_until_lifted(spark, data_dir)
        .groupBy(*COUNTRY_MEASURE_KEY)
        .agg(count("*").alias("n_periods"))
    )
    return counts.filter(col("n_periods") > 1)


def watch_windows_after_lifting(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Return the date range covering the ``days`` after each measure period, when a rebound would first appear.

    Periods that are open-ended, or whose range would extend past ``LAST_DAY``, are excluded.
    """
    lifted = _read_periods_until_lifted(spark, data_dir).filter(
        date_add(END, days) <= day(LAST_DAY)
    )
    watch_bounds = [
        date_add(END, 1).alias("watch_from"),
        date_add(END, days).alias("watch_until"),
    ]
    return lifted.select(*COUNTRY_MEASURE_KEY, *watch_bounds)


def corrections_under_measures(
    spark: SparkSession, data_dir: str, intervals_per_task: int = INTERVALS_PER_TASK
) -> DataFrame:
    """Join each negative case correction to the measures active on that date, whose case totals it reduces."""
    corrections = case_days(
        read_cases(spark, data_dir).filter(col("new_cases") < 0), "new_cases"
    )
    corrections = corrections.withColumnRenamed("location", "country")
    hot_keys = find_hot_keys(
        read_measures(spark, data_dir), ["country"], intervals_per_task
    )
    matches = join_days_to_periods(
        corrections, _read_merged_periods(spark, data_dir), ["country"], hot=hot_keys
    )
    return matches.select(*COUNTRY_MEASURE_KEY, "date", "new_cases")


def notice_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each notice to one row per listed date."""
    return explode_notice_days(read_notices(spark, data_dir))


def distinct_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices per country and measure, deduplicating those filed under multiple IDs.

    Two notices are duplicates if they list the same set of dates, ignoring order and repeats.
    """
    normalized_dates = sort_array(
        array_distinct(array_compact(coalesce("datevar", array())))
    )
    deduplicated = (
        read_notices(spark, data_dir)
        .drop("notice_id")
        .withColumn("datevar", normalized_dates)
        .distinct()
    )
    return deduplicated.groupBy(*COUNTRY_MEASURE_KEY).agg(count("*").alias("n_notices"))
