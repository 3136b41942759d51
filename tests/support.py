"""Helpers for building small datasets and comparing results. All test data is synthetic."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from curvewatch.crosscheck import build_crosscheck_sql
from curvewatch.sources import schemas

DATASETS = schemas.DATASETS


def on(text: str, plus: int = 0) -> datetime.date:
    """Parse a date in ``MM-dd`` (year 2020) or ``yyyy-MM-dd`` format and add ``plus`` days."""
    return datetime.date.fromisoformat(
        text if len(text) == 10 else f"2020-{text}"
    ) + datetime.timedelta(plus)


def at(text: str) -> datetime.datetime:
    """Parse ``MM-dd HH:mm[:ss]`` as a UTC timestamp in 2020."""
    return datetime.datetime.fromisoformat(f"2020-{text}+00:00")


def report(location, date, new=0, total=100, tests=None, continent="Europe") -> tuple:
    """Build a raw case report row."""
    return (
        location,
        continent,
        on(date) if isinstance(date, str) else date,
        new,
        total,
        tests,
    )


def series(location, new_cases: Sequence, start="04-01", **fields) -> list[tuple]:
    """Build raw case reports for consecutive days. Use ``...`` in ``new_cases`` to skip a day."""
    return [
        report(location, on(start, i), new, **fields)
        for i, new in enumerate(new_cases)
        if new is not ...
    ]


def make_revision(
    revision_id,
    issued_at,
    location,
    date,
    new=0,
    total=100,
    continent="Europe",
    withdrawn=False,
) -> tuple:
    """Build a raw case revision row."""
    return (
        revision_id,
        at(issued_at),
        *report(location, date, new, total, None, continent),
        withdrawn,
    )


def movement(country, date, region=None, district=None, every=None, **values) -> tuple:
    """Build a raw mobility row. Unspecified categories default to ``every``."""
    category_values = [values.get(category, every) for category in schemas.CATEGORIES]
    day = on(date) if isinstance(date, str) else date
    return (
        country,
        region,
        district,
        day,
        *[None if value is None else str(value) for value in category_values],
    )


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table using the raw dataset's declared schema."""
    schema = to_arrow_schema(DATASETS[name].schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_datasets(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all raw datasets to ``folder`` and return it as a ``data_dir``. Unspecified datasets are written empty."""
    assert set(rows) <= set(DATASETS)
    folder.mkdir(parents=True, exist_ok=True)
    for name in DATASETS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, ())),
            folder / f"{name}.parquet",
            row_group_size=2_000,
        )
    return str(folder)


def publish_dataset_file(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet file to a dataset's directory, simulating an upstream publisher."""
    landing_dir = folder / f"{name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    temp_path = landing_dir / ".draft"
    pq.write_table(to_arrow_table(name, rows), temp_path)
    temp_path.rename(
        landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}.parquet"
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def in_order(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order. Timestamps are normalized to UTC."""
    table = _normalize_result(result)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(in_order(result), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows_of(actual), rows_of(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(spark, job, data_dir: str, **job_kwargs) -> None:
    """Assert that a job's output matches its DuckDB cross-check query."""
    assert_same_rows(
        job(spark, data_dir, **job_kwargs),
        run_duckdb_query(data_dir, build_crosscheck_sql(job.__name__)),
    )


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(df: DataFrame) -> int:
    """Sum the shuffle bytes written from the executed plan's metrics. ``df`` must already have been collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains("shuffleBytesWritten"):
            total += node.metrics().apply("shuffleBytesWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _get_schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return 1, repr(value) if isinstance(value, list) else value


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
