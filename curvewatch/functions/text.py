"""Text matching helpers. Elsewhere, name comparisons are sensitive to case, whitespace and Unicode form."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether the text contains a literal keyword, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + re.escape(keyword))


def fold_name(name: Column) -> Column:
    """Trim spaces, normalize to Unicode NFC and lowercase, so that variants of a name match.

    Spark has no Unicode normalization, so this uses a Python UDF. Apply it to distinct names, not to every row.
    """

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.normalize("NFC").str.lower()

    # Mark the UDF nondeterministic so Catalyst cannot push it below a ``distinct`` or duplicate it in a filter.
    return normalize.asNondeterministic()(name)
