"""Strict parsing of single CSV records.

``from_csv`` silently repairs stray and unclosed quotes. Those lines should be quarantined, so records
are validated against the CSV grammar instead. Possessive quantifiers keep matching linear in the
length of the line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if it has a stray or unclosed quote."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
