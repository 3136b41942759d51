"""Find the rows of a large table that later updates supersede. Both sides of the join scale with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from curvewatch.operators.membership import MAX_BROADCAST_BYTES, KeySet
from curvewatch.sources.cases import CASE_COLUMNS, CASE_KEY, clean_columns, read_cases
from curvewatch.sources.mobility import (
    AREA_DAY_KEY,
    area_columns,
    mobility_rows,
    read_mobility,
)
from curvewatch.sources.releases import parse_release_lines, read_release_lines
from curvewatch.sources.revisions import read_revisions


def superseded_mobility_rows(
    spark: SparkSession, data_dir: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the typed mobility rows that a merge discards because a later release has the same area and date.

    Releases cover a small part of the report, and only that part is shuffled.
    """
    valid_records = parse_release_lines(read_release_lines(spark, data_dir)).filter(
        col("status") == "ok"
    )
    release_keys = KeySet(
        valid_records.select(struct(*AREA_DAY_KEY).alias("area_day")),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    keyed = read_mobility(spark, data_dir).withColumn(
        "area_day", struct(*area_columns(), "date")
    )
    return mobility_rows(release_keys.semi_join(keyed).drop("area_day"))


def superseded_case_reports(
    spark: SparkSession, data_dir: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the typed original case reports for each location and date that was later corrected or withdrawn."""
    revised_keys = KeySet(
        read_revisions(spark, data_dir).select(*CASE_KEY),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    return (
        revised_keys.semi_join(read_cases(spark, data_dir))
        .select(clean_columns(*CASE_COLUMNS))
        .distinct()
    )
