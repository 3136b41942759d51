"""Tests for input profiling and validation in loaders, the field census and streams. Malformed input is synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from curvewatch.functions.json_shapes import extract_json_shape
from curvewatch.plans.loading import datasets as loaders
from curvewatch.plans.loading.census import document_field_census
from curvewatch.sources.missing_values import MissingValueObserver
from curvewatch.sources.readers import SchemaError
from curvewatch.sources.schemas import CASE_REPORTS
from curvewatch.streaming.cases import live_monthly_cases, stream_monthly_cases
from curvewatch.streaming.inputs import stream_dataset
from tests.support import (
    to_arrow_table,
    publish_dataset_file,
    movement,
    on,
    report,
    rows_of,
    series,
)


def test_field_census_reports_undeclared_fields_type_mismatches_and_nested_fields(
    spark, datasets
):
    bodies = [
        '{"location": "A", "totl_tests": 5}',
        '{"location": 1, "location": "B: \\"7\\"", "totl_tests": -1.5e3}',
        '{"loc\\u0061tion": null, "a/~": [[1, 2], {"": true}, "x"], "cases": "NaN"}',
        *[None, "[{}]", '{"location": NaN}', '{"location": "A"} {}'],
    ]
    schema = {"": "object", "/location": "string", "/total_tests": "number"}
    assert rows_of(
        document_field_census(
            spark, datasets(case_documents=list(enumerate(bodies, 1))), schema
        )
    ) == [
        ("", "malformed", "other_type", 4, 4),
        ("", "object", "declared", 3, 1),
        ("/a~1~0", "array", "undeclared", 1, 3),
        ("/a~1~0/~", "array", "undeclared", 1, 3),
        ("/a~1~0/~", "object", "undeclared", 1, 3),
        ("/a~1~0/~", "string", "undeclared", 1, 3),
        ("/a~1~0/~/", "boolean", "undeclared", 1, 3),
        ("/a~1~0/~/~", "number", "undeclared", 1, 3),
        ("/cases", "string", "undeclared", 1, 3),
        ("/location", "null", "other_type", 1, 3),
        ("/location", "string", "declared", 2, 1),
        ("/total_tests", "number", "declared", 0, None),
        ("/totl_tests", "number", "undeclared", 2, 1),
    ]


def test_json_shape_preserves_validity_and_structure(spark):
    def parse_structure(text: str) -> object:
        def infer_types(value: object) -> object:
            if isinstance(value, dict):
                return {name: infer_types(child) for name, child in value.items()}
            return (
                [*map(infer_types, value)] if isinstance(value, list) else type(value)
            )

        try:
            return infer_types(json.loads(text, parse_int=float))
        except ValueError:
            return "malformed"

    line = '{"a1" : "x\\"2\\u00e9", "b": [-10.5e+3, 0, "", true], "c": {"d": null}}'
    mutations = ["", *'"\\:,.-e05 \t}']
    lines = [
        line[:i] + char + line[i + n_removed :]
        for i in range(len(line))
        for char in mutations
        for n_removed in (0, 1)
    ]
    lines.append('{"long": "' + "\\n1" * 200_000 + '"}')
    shape_rows = (
        spark.createDataFrame(pa.table({"line": lines}))
        .select("line", extract_json_shape(col("line")))
        .collect()
    )
    assert [
        text
        for text, shape in shape_rows
        if parse_structure(text) != parse_structure(shape)
    ] == []
    assert dict(shape_rows)[lines[-1]] == '{"long": ""}'


def test_loader_counts_missing_value_markers_in_single_pass(spark, output_dir):
    raw_values = [None, "", "", "NA", "NaN", "12 (est.)", "12.5", "7"]
    rows = [
        report("NA", on("04-01", n), float("nan") if n else 1, tests=text)
        for n, text in enumerate(raw_values)
    ]
    input_df = spark.createDataFrame(to_arrow_table("case_reports", rows + rows[:2]))
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    loaders.load_case_reports(
        spark,
        {"case_reports": input_df.mapInArrow(count_rows, input_df.schema)},
        output_dir,
    )
    counts = {
        row[1]: row[2:]
        for row in rows_of(MissingValueObserver(spark, output_dir, "cases").read())
    }
    assert counts["total_tests"] == (8, 1, 2, 1, 1, 2) and counts["new_cases"] == (
        8,
        0,
        0,
        0,
        7,
        0,
    )
    assert counts["location"] == (8, 0, 0, 0, 0, 0) and n_read.value == 10


def test_all_loaders_store_missing_value_counts(spark, datasets):
    document = {
        "location": "A",
        "continent": "",
        "date": "soon",
        "new_cases": {"$numberDouble": "NaN"},
    }
    data = datasets(
        response_measures=[("A", "M", "2020-06-31", "NA")] * 2,
        mobility_reports=[movement("A", "04-01", "", "Town", every=1, parks="<5")] * 2,
        case_documents=[(1, json.dumps(document | {"total_cases": 3}))],
        mobility_lines=[
            (1, on("08-17"), 'A,B,C,2020-08-10,1,1,"",1,NA,1'),
            (2, on("08-17"), "country_region,date"),
        ],
    )
    counts = rows_of(loaders.load_with_missing_counts(spark, data))
    assert [row for row in counts if any(row[3:])] == [
        ("case_documents", "continent", 1, 0, 1, 0, 0, 0),
        ("case_documents", "date", 1, 0, 0, 0, 0, 1),
        ("case_documents", "new_cases", 1, 0, 0, 0, 1, 0),
        ("case_documents", "total_tests", 1, 1, 0, 0, 0, 0),
        ("measures", "date_end", 2, 0, 0, 2, 0, 0),
        ("measures", "date_start", 2, 0, 0, 0, 0, 2),
        ("mobility", "parks", 1, 0, 0, 0, 0, 1),
        ("mobility", "sub_region_1", 1, 0, 1, 0, 0, 0),
        ("mobility_releases", "parks", 1, 0, 1, 0, 0, 0),
        ("mobility_releases", "workplaces", 1, 0, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("column", ["new_cases", "continent", "date"])
def test_stream_rejects_new_file_with_missing_column(
    spark, tmp_path, output_dir, column
):
    publish_dataset_file(tmp_path, "case_reports", series("A", [1]))
    stream = live_monthly_cases(
        stream_dataset(spark, str(tmp_path), CASE_REPORTS, output_dir), output_dir
    )
    invalid_table = to_arrow_table("case_reports", series("B", [2])).drop_columns(
        column
    )
    pq.write_table(invalid_table, tmp_path / "case_reports.parquet/faulty.parquet")
    with pytest.raises(
        SchemaError, match=f"faulty.parquet lacks the column.* {column}"
    ):
        stream.catch_up()
    assert rows_of(stream.read()) == [("Europe", 2020, 4, 1, 1)]


def test_stream_rejects_json_with_mismatched_field_names(spark, tmp_path, output_dir):
    (tmp_path / "case_reports.json").mkdir()
    stream = live_monthly_cases(
        stream_dataset(spark, str(tmp_path), CASE_REPORTS, output_dir), output_dir
    )
    (tmp_path / "case_reports.json/1.json").write_text(
        json.dumps({"country": "A", "continent": "Asia"})
    )
    for start_stream in (
        stream.catch_up,
        lambda: stream_monthly_cases(spark, str(tmp_path), output_dir),
    ):
        with pytest.raises(SchemaError, match="lacks the column.* location, date"):
            start_stream()
    assert not list(Path(output_dir).rglob("_manifests"))
