"""Read and parse later releases of the mobility report, which arrive as CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    regexp_extract,
    size,
    when,
)

from curvewatch.functions.arrays import evaluate_once
from curvewatch.functions.csv_records import split_csv_line, unquote
from curvewatch.functions.parsing import blank_to_null, parse_day, parse_percent
from curvewatch.sources.missing_values import spellings
from curvewatch.sources.mobility import AREA_KEY
from curvewatch.sources.readers import locate_dataset, read_dataset
from curvewatch.sources.schemas import CATEGORIES, MOBILITY_LINES
from curvewatch.sources.text_lines import read_numbered_lines

# Maps each field to its parser, in CSV column order.
RECORD_SCHEMA = {
    **dict.fromkeys(AREA_KEY, blank_to_null),
    "date": parse_day,
    **dict.fromkeys(CATEGORIES, parse_percent),
}

_HEADER_PATTERN = r'\A(?:country_region|"country_region")(?:,|\z)'
_RELEASE_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id``, ``release_date`` and ``body``, from a table of lines or the files in ``mobility_lines.csv``.

    A file's release date is the last ``yyyy-MM-dd`` in its path.
    """
    source, source_format = locate_dataset(spark, data_dir, MOBILITY_LINES)
    if source_format != "csv":
        return read_dataset(spark, data_dir, MOBILITY_LINES)
    release_date = coalesce(
        parse_day(regexp_extract("file", _RELEASE_DATE_PATTERN, 1)),
        raise_error(concat(lit("No release date in the path "), col("file"))),
    )
    return read_numbered_lines(spark, source).select(
        "line_id", release_date.alias("release_date"), "body"
    )


def parse_release_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, adding the typed fields, their raw values (``spellings``) and a ``status``.

    The status is ``ok`` or a rejection reason: ``malformed``, ``no_country`` or ``bad_date``. Empty lines and
    headers are skipped. An invalid percentage becomes null and does not cause the line to be rejected.
    """
    body = col("body")
    records = lines.filter((body != "") & ~body.rlike(_HEADER_PATTERN))
    tokenized = records.withColumn("fields", evaluate_once(split_csv_line(body)))
    is_well_formed = size("fields").eqNullSafe(len(RECORD_SCHEMA))
    raw_values = {
        name: when(is_well_formed, unquote(get("fields", index)))
        for index, name in enumerate(RECORD_SCHEMA)
    }
    parsed = tokenized.withColumns(
        {name: parse(raw_values[name]) for name, parse in RECORD_SCHEMA.items()}
    )
    status = (
        when(~is_well_formed, "malformed")
        .when(col("country_region").isNull(), "no_country")
        .when(col("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return parsed.select("*", spellings(raw_values), status.alias("status")).drop(
        "fields"
    )
