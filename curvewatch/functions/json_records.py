"""Strict parsing of JSON documents whose fields may hold a value of any type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    rint,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from curvewatch.functions.parsing import parse_whole_decimal

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_line(line: Column, schema: StructType) -> Column:
    """Parse a line containing exactly one JSON object. Return null for anything else.

    ``from_json`` ignores trailing content after the first object. To detect it, the line is wrapped
    in an array and followed by a sentinel element containing the line's hash. The sentinel is parsed
    as the second element only if the line contains exactly one value.
    """
    line_hash = xxhash64(line).cast("string")
    wrapped_json = concat(
        lit('{"items":['), line, lit(',{"_seal":'), line_hash, lit("}]}")
    )
    item_schema = StructType([*schema.fields, StructField("_seal", StringType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("broken", StringType()),
        ]
    )

    def extract_record(parsed: Column) -> Column:
        is_valid = parsed["broken"].isNull() & (
            get(parsed["items"], 1)["_seal"] == line_hash
        )
        return when(is_valid, get(parsed["items"], 0))

    # ``transform`` binds the parsed value to a lambda variable, so repeated references do not reparse the line.
    return transform(
        array(from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)),
        extract_record,
    )[0]


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a non-empty JSON string, otherwise null."""
    return when(
        schema_of_variant(value) == "STRING", nullif(value.cast("string"), lit(""))
    )


def json_whole_number(value: Column) -> Column:
    """Convert a variant to bigint if it is an integer-valued JSON number or plain decimal string, otherwise null."""
    # A variant stores a number as a double if and only if it is written in scientific notation.
    number = when(schema_of_variant(value) == "DOUBLE", value.try_cast("double"))
    return coalesce(
        parse_whole_decimal(value.cast("string")),
        when(number == rint(number), number.try_cast("bigint")),
    )
