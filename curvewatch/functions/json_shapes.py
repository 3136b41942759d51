"""Infer the structure of JSON documents with an unknown schema."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, regexp_replace

# JSON string and number tokens. Possessive quantifiers keep matching linear in the length of the line.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_TYPED_PATHS_TYPE = pa.list_(pa.struct({"path": pa.string(), "type": pa.string()}))


def extract_json_shape(line: Column) -> Column:
    """Replace string values with empty strings and numbers with 0, preserving whether the line is valid JSON.

    Each match starts where the previous one ended, so nothing after a malformed token is replaced. Padding
    each 0 with spaces prevents fragments of a malformed number from merging into a valid one.
    """
    masked = regexp_replace(
        line, rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}', '$1""'
    )
    return regexp_replace(
        masked, rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+){_NUMBER_PATTERN}', "$1 0 "
    )


def extract_typed_paths(shape: Column) -> Column:
    """Return the distinct ``path`` and ``type`` pairs of all values in an ``extract_json_shape`` result.

    Paths are JSON pointers with ``~`` in place of array indices. For duplicate keys, the last value is used.
    Non-objects and input nested too deeply to parse (thousands of levels) yield a single ``malformed`` entry.
    """

    @arrow_udf("array<struct<path: string, type: string>>")
    def extract_paths(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [_collect_typed_paths(text) for text in shapes.to_pylist()],
            _TYPED_PATHS_TYPE,
        )

    # Mark the UDF nondeterministic so Catalyst cannot push it below an aggregation or duplicate it in a filter.
    return extract_paths.asNondeterministic()(make_valid_utf8(shape))


def _collect_typed_paths(shape: str | None) -> list[tuple[str, str]]:
    try:
        # ``int`` rejects NaN and Infinity, which Python accepts by default but are not valid JSON.
        document = json.loads(shape or "", parse_constant=int)
    except (ValueError, RecursionError):
        document = None
    if not isinstance(document, dict):
        return [("", "malformed")]
    typed_paths, stack = set(), [("", document)]
    while stack:
        path, value = stack.pop()
        typed_paths.add(
            (path.encode(errors="replace").decode(), _JSON_TYPE_NAMES[type(value)])
        )
        if isinstance(value, dict):
            stack += [
                (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", child)
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}/~", child) for child in value]
    return sorted(typed_paths)
