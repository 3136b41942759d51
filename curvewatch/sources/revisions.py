"""Read and deduplicate the revisions that correct, add or withdraw case reports."""

from pyspark.sql import DataFrame, SparkSession

from curvewatch.operators.ranking import latest_per_key
from curvewatch.sources.cases import CASE_KEY, clean_columns
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import CASE_REVISIONS

# Revisions are applied in this order, regardless of arrival order.
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw revisions, including duplicates."""
    return read_dataset(spark, data_dir, CASE_REVISIONS)


def distinct_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return one typed row per ``revision_id``. Rows with the same ID are assumed to be exact duplicates."""
    return revisions.select(clean_columns("revision_id", *columns)).distinct()


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the most recently issued revision for each location and date, breaking ties by highest ID."""
    return latest_per_key(revisions, CASE_KEY, PRECEDENCE_COLUMNS)
