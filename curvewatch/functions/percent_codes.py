"""Lossless dictionary encoding for up to six string columns that mostly contain percentages.

A percent change from baseline is at least -100 and rarely tenfold, so ten bits cover the common values and the
missing-value tokens. Each row's codes are bit-packed into one bigint. Other strings go in a fallback column.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, shiftright, split_part, when

from curvewatch.functions.parsing import MISSING_TOKENS, parse_percent

_BITS_PER_CODE = 10
_COMMON_PERCENT_RANGE = range(-100, 900)
_DICTIONARY_VALUES = [*map(str, _COMMON_PERCENT_RANGE), *MISSING_TOKENS, None]
_FALLBACK_CODE = (1 << _BITS_PER_CODE) - 1
_CODES, _OTHER_TEXTS = "_codes", "_other_texts"


def encode_percents(rows: pa.Table, names: Sequence[str]) -> pa.Table:
    """Replace the named columns with their encoding. Encoded rows are equal if and only if the originals are."""
    if len(names) * _BITS_PER_CODE >= 64:
        raise ValueError(f"A bigint cannot hold the codes of {len(names)} columns")
    string_type = rows[names[0]].type
    dictionary = pa.array(_DICTIONARY_VALUES, string_type)
    packed_codes = np.zeros(rows.num_rows, np.int64)
    fallbacks = []
    for col_index, name in enumerate(names):
        code = pc.index_in(rows[name], dictionary)
        packed_codes |= code.fill_null(_FALLBACK_CODE).to_numpy().astype(np.int64) << (
            col_index * _BITS_PER_CODE
        )
        fallback = pc.if_else(code.is_null(), rows[name], pa.scalar("", string_type))
        fallbacks.append(
            pc.replace_substring(pc.replace_substring(fallback, "%", "%p"), ",", "%c")
        )
    fallback_text = pc.ascii_rtrim(
        pc.binary_join_element_wise(*fallbacks, pa.scalar(",", string_type)), ","
    )
    return (
        rows.drop_columns(list(names))
        .append_column(_CODES, pa.array(packed_codes))
        .append_column(_OTHER_TEXTS, fallback_text)
    )


def decode_text(col_index: int) -> Column:
    """Decode the original string of the encoded column at the given zero-based index."""
    code = _extract_code(col_index)
    text = when(
        code < len(_COMMON_PERCENT_RANGE),
        (code + _COMMON_PERCENT_RANGE.start).cast("string"),
    ).when(code == _FALLBACK_CODE, _decode_fallback_text(col_index))
    for token in MISSING_TOKENS:
        text = text.when(code == _DICTIONARY_VALUES.index(token), token)
    return text


def decode_percent(col_index: int) -> Column:
    """Decode a percentage. Equivalent to ``parse_percent(decode_text(col_index))``, but parses only fallback values."""
    code = _extract_code(col_index)
    return when(
        code < len(_COMMON_PERCENT_RANGE), code + _COMMON_PERCENT_RANGE.start
    ).when(code == _FALLBACK_CODE, parse_percent(_decode_fallback_text(col_index)))


def _extract_code(col_index: int) -> Column:
    return (
        shiftright(_CODES, col_index * _BITS_PER_CODE)
        .bitwiseAND(_FALLBACK_CODE)
        .cast("int")
    )


def _decode_fallback_text(col_index: int) -> Column:
    escaped = split_part(_OTHER_TEXTS, lit(","), lit(col_index + 1))
    return replace(replace(escaped, lit("%c"), lit(",")), lit("%p"), lit("%"))
