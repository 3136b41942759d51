"""Parse raw values into typed columns, normalizing missing values to null.

Spark's casts are lenient (they trim, and accept ``2020-6`` as a date) and slow on failure, so every
parser validates the format first. ``\\A`` and ``\\z`` are used because ``$`` allows a trailing newline.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, substring_index, when
from pyspark.sql.types import DataType, IntegralType

# Placeholders that the source datasets use for a missing number or date.
MISSING_TOKENS = ("", "NA", "NaN")

TEST_COUNT_PATTERN = r"\A[0-9]{1,15}(?:[.]0)?\z"
PERCENT_PATTERN = r"\A-?[0-9]{1,9}\z"
WHOLE_DECIMAL_PATTERN = r"\A-?[0-9]+(?:[.]0+)?\z"
DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty, in a form that supports Parquet predicate pushdown."""
    return text.isNull() | (text == "")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other values, including ``NA``, are valid names and stay unchanged."""
    return when(text != "", text)


def whole_count(number: Column) -> Column:
    """Cast a floating-point count to bigint, mapping NaN to null."""
    return when(~isnan(number), number.try_cast("bigint"))


def parse_whole_decimal(text: Column, pattern: str = WHOLE_DECIMAL_PATTERN) -> Column:
    """Parse values like ``12``, ``-3`` or ``12.0`` as bigint. Return null for anything else, such as ``12.5``."""
    return when(text.rlike(pattern), substring_index(text, ".", 1).try_cast("bigint"))


def parse_test_count(text: Column) -> Column:
    """Parse a test count formatted like ``1200`` or ``1200.0``. Return null for anything else."""
    return parse_whole_decimal(text, TEST_COUNT_PATTERN)


def parse_percent(text: Column) -> Column:
    """Parse a signed integer percentage. Return null for values like ``12.5``, ``-3.0`` or ``<5``."""
    return when(text.rlike(PERCENT_PATTERN), text.try_cast("int"))


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Return null for anything else."""
    return when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def convert_or_default(
    value: Column, parser: Callable[[Column], Column], default: object
) -> Column:
    """Apply a parser, falling back to ``default`` for unparseable values. Nulls are preserved."""
    return when(value.isNotNull(), coalesce(parser(value), lit(default)))


def text_to_type(
    text: Column, data_type: DataType, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Cast a string column from a CSV file or untyped table. Missing and unparseable values become null."""
    cleaned = when(~text.isin(*missing_tokens), text)
    if isinstance(data_type, IntegralType):
        cleaned = parse_whole_decimal(cleaned)
    return cleaned.try_cast(data_type)
