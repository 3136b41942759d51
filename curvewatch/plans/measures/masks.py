"""Peak adoption periods of a measure, by default the mask mandate in Europe, and case counts during them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, monotonically_increasing_id

from curvewatch.functions.dates import Day
from curvewatch.functions.text import contains_keyword
from curvewatch.operators.intervals import (
    END,
    START,
    rename_to_period_columns,
    to_boundary_events,
    expand_intervals,
    merge_intervals,
    sum_boundary_events,
    peak_days,
    peak_periods,
)
from curvewatch.operators.ordering import add_global_row_number
from curvewatch.operators.ranking import filter_max_with_ties
from curvewatch.plans.cases.trends import COMPARED_CONTINENTS, daily_continent_trend
from curvewatch.sources.cases import filter_by_continent, read_cases
from curvewatch.sources.measures import (
    COUNTRY_MEASURE_KEY,
    MASKS_MANDATORY,
    DEFAULT_END_DATE,
    dated_measures,
    has_open_end,
    explode_notice_days,
    measure_intervals,
    read_measures,
    read_notices,
)
from curvewatch.sources.work_tables import WorkTable
from curvewatch.sources.workspace import checkpoint

EUROPE = "Europe"


def _read_mandates(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return read_measures(spark, data_dir).filter(col("measure") == measure)


def continent_peaks(
    mandates: DataFrame, cases: DataFrame, continent: str, open_end: Day
) -> DataFrame:
    """Return the periods with the most active unmerged intervals of one measure across a continent."""
    deltas = sum_boundary_events(
        to_boundary_events(measure_intervals(mandates, open_end), COUNTRY_MEASURE_KEY),
        COUNTRY_MEASURE_KEY,
    )
    return peak_periods(
        filter_by_continent(deltas, cases, continent, few_per_country=True), ["measure"]
    ).drop("measure")


def daily_cases_in_periods(
    cases: DataFrame,
    periods: DataFrame,
    continents: Sequence[str],
    envelope: bool = False,
) -> DataFrame:
    """Return daily new cases in ``continents`` during disjoint periods, including the gaps if ``envelope`` is set."""
    if envelope:
        periods = periods.agg(F.min(START).alias(START), F.max(END).alias(END))
    # Safe to broadcast: there is at most one row per calendar day.
    days = broadcast(expand_intervals(periods).select("date"))
    return daily_continent_trend(cases.join(days, "date", "left_semi"), continents)


def countries_with_measure(
    spark: SparkSession, data_dir: str, keyword: str = "mask", continent: str = EUROPE
) -> DataFrame:
    """Return the countries in ``continent`` with a measure code containing ``keyword``, regardless of dates."""
    matching = read_measures(spark, data_dir).filter(
        contains_keyword(col("measure"), keyword)
    )
    countries = matching.select("country").distinct()
    return filter_by_continent(
        countries, read_cases(spark, data_dir), continent, few_per_country=True
    )


def stage_mask_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Write mandates to the ``mask_intervals`` work table, filling open ends and numbering by country and dates."""
    mandates = filter_by_continent(
        _read_mandates(spark, data_dir, measure), read_cases(spark, data_dir), continent
    )
    # A checkpointed unique ID breaks ties, so the sort can spread identical rows across tasks.
    intervals = checkpoint(
        dated_measures(mandates, open_end).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    schema = "country string, date_start date, date_end date, number bigint"
    with WorkTable(spark, output_dir, "mask_intervals", schema) as table:
        table.insert(
            add_global_row_number(
                intervals, ["country", START, END, "serial"], "number"
            ).drop("measure", "serial")
        )
    return table.read()


def stage_mask_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Write one row per mandate and day to the ``mask_days`` work table, appending open-ended mandates last."""
    mandates = filter_by_continent(
        _read_mandates(spark, data_dir, measure), read_cases(spark, data_dir), continent
    )
    mandates = checkpoint(mandates)
    with WorkTable(
        spark, output_dir, "mask_days", "country string, date date, day_number int"
    ) as table:
        for batch_filter in (~has_open_end(), has_open_end()):
            days = expand_intervals(
                measure_intervals(mandates.filter(batch_filter), open_end)
            )
            table.append(
                days.select(
                    "date", (datediff("date", START) + 1).alias("day_number"), "country"
                )
            )
    return table.read()


def peak_measure_days(
    spark: SparkSession,
    data_dir: str,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Return all days tied for the most active mandates, counting a country's overlapping mandates separately."""
    mandates = _read_mandates(spark, data_dir, measure)
    periods = continent_peaks(
        mandates, read_cases(spark, data_dir), continent, open_end
    )
    return expand_intervals(periods).select("date", "n_active")


def peak_measure_periods(
    spark: SparkSession,
    data_dir: str,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Return the start and end date of each run of consecutive peak days."""
    mandates = _read_mandates(spark, data_dir, measure)
    return rename_to_period_columns(
        continent_peaks(mandates, read_cases(spark, data_dir), continent, open_end)
    )


def peak_days_by_countries(
    spark: SparkSession,
    data_dir: str,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Return all days tied for the most distinct countries with an active mandate."""
    periods = merge_intervals(
        measure_intervals(_read_mandates(spark, data_dir, measure), open_end),
        COUNTRY_MEASURE_KEY,
    )
    days = peak_days(
        filter_by_continent(periods, read_cases(spark, data_dir), continent),
        ["measure"],
    )
    return days.select("date", col("n_active").alias("n_countries"))


def peak_days_from_notices(
    spark: SparkSession,
    data_dir: str,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
) -> DataFrame:
    """Return the days listed most often in the mandate's notices, including ties."""
    notice_days = explode_notice_days(
        read_notices(spark, data_dir).filter(col("measure") == measure)
    )
    country_counts = filter_by_continent(
        notice_days.groupBy(*COUNTRY_MEASURE_KEY, "date").count(),
        read_cases(spark, data_dir),
        continent,
    )
    daily_counts = country_counts.groupBy("measure", "date").agg(
        F.sum("count").alias("n_active")
    )
    return filter_max_with_ties(daily_counts, "n_active", ["measure"]).drop("measure")


def daily_cases_in_peak(
    spark: SparkSession,
    data_dir: str,
    continents: Sequence[str] = COMPARED_CONTINENTS,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
    envelope: bool = False,
) -> DataFrame:
    """Return daily new cases in ``continents`` on the mandate's peak days in ``continent``.

    If ``envelope`` is set, also include the days between separate peaks.
    """
    cases = read_cases(spark, data_dir)
    periods = continent_peaks(
        _read_mandates(spark, data_dir, measure), cases, continent, open_end
    )
    return daily_cases_in_periods(cases, periods, continents, envelope)


def daily_cases_in_envelope(
    spark: SparkSession,
    data_dir: str,
    continents: Sequence[str] = COMPARED_CONTINENTS,
    measure: str = MASKS_MANDATORY,
    continent: str = EUROPE,
    open_end: Day = DEFAULT_END_DATE,
) -> DataFrame:
    """Return daily new cases in ``continents`` from the mandate's first peak day to its last, including gaps."""
    return daily_cases_in_peak(
        spark, data_dir, continents, measure, continent, open_end, envelope=True
    )
