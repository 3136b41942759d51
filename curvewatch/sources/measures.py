"""Readers and parsers for government response measures and the notices that list their dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from curvewatch.functions.arrays import evaluate_once
from curvewatch.functions.dates import Day, day
from curvewatch.functions.parsing import is_blank, parse_day
from curvewatch.operators.reshape import explode_non_null
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import MEASURE_NOTICES, RESPONSE_MEASURES

# Measure code for mask mandates, and the default end date for open-ended measures.
MASKS_MANDATORY = "MasksMandatory"
DEFAULT_END_DATE = "2020-08-01"

COUNTRY_MEASURE_KEY = ("country", "measure")


def read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measures, renaming ``response_measure`` to ``measure``. Dates remain strings."""
    return read_dataset(spark, data_dir, RESPONSE_MEASURES).withColumnRenamed(
        "response_measure", "measure"
    )


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw notices, renaming ``response_measure`` to ``measure``."""
    return read_dataset(spark, data_dir, MEASURE_NOTICES).withColumnRenamed(
        "response_measure", "measure"
    )


def has_open_end() -> Column:
    """Return whether a raw measure is open-ended: ``date_end`` is null, empty or ``NA``."""
    return is_blank(col("date_end")) | (col("date_end") == "NA")


def typed_measure_columns() -> list[Column]:
    """Return the key columns, the parsed dates (null if open-ended or invalid) and a validation ``status``."""
    start = parse_day(col("date_start"))
    end = parse_day(col("date_end"))
    status = (
        when(start.isNull(), "bad_start")
        .when(has_open_end(), "open")
        .when(end.isNull(), "bad_end")
        .when(end < start, "inverted")
        .otherwise("closed")
    )
    return [
        *map(col, COUNTRY_MEASURE_KEY),
        start.alias("date_start"),
        end.alias("date_end"),
        status.alias("status"),
    ]


def is_valid_interval() -> Column:
    """Return whether a parsed measure has status ``open`` or ``closed``."""
    return col("status").isin("open", "closed")


def dated_measures(measures: DataFrame, open_end: Day = DEFAULT_END_DATE) -> DataFrame:
    """Return measures with valid start and end dates, using ``open_end`` for open-ended measures.

    Duplicates and inverted intervals are kept.
    """
    dates = struct(
        parse_day(col("date_start")).alias("date_start"),
        when(has_open_end(), day(open_end))
        .otherwise(parse_day(col("date_end")))
        .alias("date_end"),
    )
    parsed = measures.select(
        *COUNTRY_MEASURE_KEY, evaluate_once(dates).alias("dates")
    ).select(*COUNTRY_MEASURE_KEY, "dates.*")
    return parsed.filter(col("date_start").isNotNull() & col("date_end").isNotNull())


def measure_intervals(
    measures: DataFrame, open_end: Day = DEFAULT_END_DATE
) -> DataFrame:
    """Return measures whose inclusive date range covers at least one day. Duplicates are kept."""
    return dated_measures(measures, open_end).filter(
        col("date_start") <= col("date_end")
    )


def measure_starts(measures: DataFrame) -> DataFrame:
    """Return each distinct country, measure and valid start date (``date``), ignoring the end date."""
    starts = measures.select(
        *COUNTRY_MEASURE_KEY, parse_day(col("date_start")).alias("date")
    )
    return starts.filter(col("date").isNotNull()).distinct()


def explode_notice_days(notices: DataFrame) -> DataFrame:
    """Explode each notice into one row per listed ``date``. Duplicates are kept."""
    return explode_non_null(notices, "datevar").withColumnRenamed("datevar", "date")
