"""Read and parse case counts exported from a document database as JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, try_variant_get, when
from pyspark.sql.types import VariantType

from curvewatch.functions.arrays import evaluate_once
from curvewatch.functions.dates import parse_instant, utc_day
from curvewatch.functions.json_records import (
    json_string,
    json_whole_number,
    parse_json_line,
)
from curvewatch.operators.ranking import latest_per_key
from curvewatch.sources.cases import CASE_COLUMNS, CASE_KEY
from curvewatch.sources.missing_values import spellings
from curvewatch.sources.readers import locate_dataset, read_dataset
from curvewatch.sources.schemas import CASE_DOCUMENTS, schema_of
from curvewatch.sources.text_lines import read_numbered_lines

# The fields are declared as variants because a count may be encoded as 12, "12" or {"$numberDouble": "NaN"}.
DOCUMENT_SCHEMA = schema_of(**{name: VariantType() for name in CASE_COLUMNS})

_DECODERS = {
    "location": json_string,
    "continent": json_string,
    "date": lambda value: utc_day(
        parse_instant(try_variant_get(value, "$['$date']", "string"))
    ),
    "new_cases": json_whole_number,
    "total_cases": json_whole_number,
    "total_tests": json_whole_number,
}


def read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id`` and ``body``, from a table of lines or from the files in ``case_documents.json``."""
    source, source_format = locate_dataset(spark, data_dir, CASE_DOCUMENTS)
    if source_format == "json":
        return read_numbered_lines(spark, source).select("line_id", "body")
    return read_dataset(spark, data_dir, CASE_DOCUMENTS)


def parse_documents(
    lines_df: DataFrame, fields: tuple[str, ...] = CASE_COLUMNS
) -> DataFrame:
    """Add the typed ``fields``, the raw text of missing values (``spellings``) and a validation ``status``.

    The status is ``ok``, ``malformed``, ``no_location`` or ``no_date``.
    """
    parsed_df = lines_df.withColumn(
        "document", evaluate_once(parse_json_line(col("body"), DOCUMENT_SCHEMA))
    )
    document = col("document")
    decoded = struct(
        document.isNull().alias("malformed"),
        *[_DECODERS[name](document[name]).alias(name) for name in fields]
    )
    null_markers = spellings(
        {
            name: when(col("decoded")[name].isNull(), _raw_value_text(document[name]))
            for name in fields
        }
    )
    typed_df = parsed_df.withColumn("decoded", evaluate_once(decoded)).select(
        *lines_df.columns, "decoded.*", null_markers
    )
    status = (
        when(col("malformed"), "malformed")
        .when(col("location").isNull(), "no_location")
        .when(col("date").isNull(), "no_date")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status).drop("malformed")


def _raw_value_text(value: Column) -> Column:
    return coalesce(
        try_variant_get(value, "$['$numberDouble']", "string"), value.cast("string")
    )


def current_documents(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Return location, date and ``columns`` from the latest valid document for each location and date."""
    fields = (*CASE_KEY, *columns)
    valid_df = (
        parse_documents(lines_df, fields)
        .filter(col("status") == "ok")
        .select("line_id", *fields)
    )
    return latest_per_key(valid_df, CASE_KEY, ["line_id"]).drop("line_id")
