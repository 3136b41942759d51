"""Simple, unoptimized DuckDB reference queries for cross-checking job results.

The queries live in the ``sql`` directories, are named after their jobs, and read the raw datasets as views.
A query can reference any other query by name.
"""

import re
import textwrap
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_crosscheck_sql(name: str) -> str:
    """Build the named query with its dependencies inlined as CTEs, so it needs only the raw datasets."""
    *dependencies, _ = _resolve_dependency_order(name, [])
    if not dependencies:
        return statements()[name]
    ctes = ",\n".join(
        f"{cte} AS (\n{textwrap.indent(statements()[cte], '  ')}\n)"
        for cte in [*dependencies, name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str, resolved: list[str]) -> list[str]:
    for dependency in _TABLE_REFERENCE_PATTERN.findall(statements()[name]):
        if dependency in statements() and dependency not in resolved:
            _resolve_dependency_order(dependency, resolved)
    resolved.append(name)
    return resolved
