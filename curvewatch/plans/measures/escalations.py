"""Sequential pattern mining on the order in which countries introduced measures."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewatch.operators.sequences import frequent_sequences
from curvewatch.sources.measures import (
    COUNTRY_MEASURE_KEY,
    is_valid_interval,
    read_measures,
    typed_measure_columns,
)
from curvewatch.sources.workspace import checkpoint


def common_measure_sequences(
    spark: SparkSession, data_dir: str, min_countries: int = 5, min_share: float = 0.05
) -> DataFrame:
    """Return frequent sequences of measures and how long countries took to introduce them.

    A measure is introduced at the start of its first valid interval in a country. Sequences may skip measures,
    and same-day measures are not sequential. Support must reach both ``min_countries`` and ``min_share`` of all
    countries. ``confidence`` is the share of countries matching the prefix that went on to the final measure.
    """
    valid_intervals = (
        read_measures(spark, data_dir)
        .select(typed_measure_columns())
        .filter(is_valid_interval())
    )
    first_starts = checkpoint(
        valid_intervals.groupBy(*COUNTRY_MEASURE_KEY).agg(
            F.min("date_start").alias("date")
        )
    )
    min_support = max(
        min_countries,
        math.ceil(
            Fraction(str(min_share)) * first_starts.select("country").distinct().count()
        ),
    )
    sequences = frequent_sequences(first_starts, *COUNTRY_MEASURE_KEY, min_support)
    return sequences.withColumnsRenamed(
        {"items": "measures", "n_entities": "n_countries"}
    )
