"""Test raw dataset readers and transactional table storage."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from curvewatch.plans.cases.trends import monthly_cases_global
from curvewatch.plans.loading.datasets import load_case_reports
from curvewatch.plans.loading.updates import upsert_case_revisions
from curvewatch.session import temporary_settings
from curvewatch.sources.cases import read_cases
from curvewatch.sources.files import StoragePath
from curvewatch.sources.readers import SchemaError, dataset_fingerprint, read_dataset
from curvewatch.sources.revisions import read_revisions
from curvewatch.sources.schemas import CASE_REPORTS
from curvewatch.sources.stored import MergeOnReadTable, TransactionalTable
from curvewatch.sources.text_lines import read_numbered_lines
from curvewatch.sources.work_tables import WorkTable
from curvewatch.sources.workspace import resolve_output_path, get_shared_dir
from tests.messy_data import generate_messy_datasets
from tests.support import DATASETS, to_arrow_table, report, make_revision, rows_of


@pytest.fixture
def numbers(spark):
    return lambda *values: spark.createDataFrame(
        [(value,) for value in values], "id bigint"
    )


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose write fails in one task after some rows have been written."""
    failing_id = when(col("id") == 8, raise_error("stop")).otherwise(col("id"))
    return spark.range(9, numPartitions=3).withColumn("id", failing_id)


def test_schema_error_names_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table("case_reports", []).drop_columns("total_tests"),
        tmp_path / "case_reports.parquet",
    )
    with pytest.raises(SchemaError, match="lacks the column.* total_tests"):
        read_cases(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        *[
            ("case_reports", column)
            for column in ("location", "new_cases", "total_cases", "total_tests")
        ],
        ("case_revisions", "withdrawn"),
        ("measure_notices", "datevar"),
        ("population_estimates", "year"),
    ],
)
@pytest.mark.parametrize("faulty", ["a", "b"])
def test_schema_error_names_column_missing_from_one_file(
    spark, tmp_path, name, column, faulty
):
    table = to_arrow_table(name, generate_messy_datasets(seed=1)[name])
    dataset_dir = tmp_path / f"{name}.parquet"
    dataset_dir.mkdir()
    for file_stem in "ab":
        pq.write_table(table, dataset_dir / f"{file_stem}.parquet")
    read_dataset(spark, str(tmp_path), DATASETS[name])
    pq.write_table(table.drop_columns(column), dataset_dir / f"{faulty}.parquet")
    with pytest.raises(SchemaError, match=f"lacks the column.* {column}"):
        read_dataset(spark, str(tmp_path), DATASETS[name])


def test_sparse_dataset_requires_column_in_at_least_one_file(spark, tmp_path):
    sparse_dataset = replace(CASE_REPORTS, sparse=True)
    table = to_arrow_table("case_reports", [report("A", "04-01", 3)])
    (tmp_path / "case_reports.parquet").mkdir()
    pq.write_table(
        table.drop_columns("new_cases"), tmp_path / "case_reports.parquet/a.parquet"
    )
    with pytest.raises(SchemaError, match="new_cases"):
        read_dataset(spark, str(tmp_path), sparse_dataset)
    pq.write_table(table, tmp_path / "case_reports.parquet/b.parquet")
    assert rows_of(
        read_dataset(spark, str(tmp_path), sparse_dataset).select("new_cases")
    ) == [(None,), (3,)]


def test_rejects_json_with_mismatched_field_names(spark, tmp_path, output_dir):
    (tmp_path / "case_reports.json").write_text(
        json.dumps({"country": "A", "day": "2020-04-01"})
    )
    with pytest.raises(SchemaError, match="lacks the column.* location, date"):
        load_case_reports(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


def test_file_not_found_error_names_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="case_reports"):
        read_cases(spark, str(tmp_path))


def test_casts_mismatched_types_and_partition_columns_to_schema(spark, tmp_path):
    rows = [make_revision(1, "08-14 23:30", "A", "04-01", 3)]
    table = to_arrow_table("case_revisions", rows)
    type_overrides = {"issued_at": pa.timestamp("us"), "new_cases": pa.int32()}
    cast_table = table.cast(
        pa.schema(
            {
                field.name: type_overrides.get(field.name, field.type)
                for field in table.schema
            }
        )
    )
    pq.write_to_dataset(
        cast_table, tmp_path / "case_revisions.parquet", partition_cols=["date"]
    )
    assert rows_of(read_revisions(spark, str(tmp_path))) == rows


def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    lines = [
        "Date,iso,Location,continent,new_cases,total_cases,total_tests",
        '2020-04-01,X,"A, ""B""",NA,NA,12.0,NA',
    ]
    (tmp_path / "case_reports.csv").write_text("\n".join(lines))
    assert rows_of(read_cases(spark, str(tmp_path))) == [
        report('A, "B"', "04-01", None, 12, "NA", continent="NA")
    ]


def test_missing_json_fields_are_null(spark, tmp_path):
    (tmp_path / "case_reports.json").write_text(
        json.dumps({"location": "A", "date": "2020-04-01", "new_cases": 3})
    )
    assert rows_of(read_cases(spark, str(tmp_path))) == [
        report("A", "04-01", 3, None, continent=None)
    ]


def test_reads_dataset_from_catalog_table(spark, datasets):
    reports = [report("A", "04-01")]
    spark.sql("CREATE DATABASE landing")
    spark.catalog.createTable(
        "landing.case_reports", f"{datasets(case_reports=reports)}/case_reports.parquet"
    )
    assert rows_of(read_cases(spark, "catalog:landing")) == reports
    assert (
        len(
            {
                dataset_fingerprint(spark, "catalog:landing", CASE_REPORTS)
                for _ in range(2)
            }
        )
        == 1
    )


def test_job_reads_temp_view_of_upserted_table(spark, datasets):
    revision = make_revision(1, "08-14 10:00", "A", "04-01", 9)
    input_dir = datasets(
        case_reports=[report("A", "04-01", 1)], case_revisions=[revision]
    )
    upsert_case_revisions(spark, input_dir).createTempView("case_reports")
    try:
        assert rows_of(monthly_cases_global(spark, "catalog:")) == [(2020, 4, 9)]
        assert (
            len(
                {dataset_fingerprint(spark, "catalog:", CASE_REPORTS) for _ in range(2)}
            )
            == 2
        )
    finally:
        spark.catalog.dropTempView("case_reports")


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {index}" if index % 7 else "" for index in range(300)]
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]) + "\n")
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "0",
    }
    with temporary_settings(spark, small_split_settings):
        numbered_df = read_numbered_lines(spark, str(tmp_path)).select(
            "line_id", "body"
        )
        assert rows_of(numbered_df) == list(enumerate(lines, 1))


def test_output_defaults_to_unique_path_in_shared_dir(spark):
    first_path = resolve_output_path(spark, None, "table")
    second_path = resolve_output_path(spark, None, "table")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = StoragePath(spark, str(tmp_path / "note"))
    path.create_text("première")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "première"


def test_failed_write_preserves_last_committed_snapshot(
    spark, output_dir, numbers, failing_rows
):
    table = TransactionalTable(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(numbers(1, 2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stop"):
            write(failing_rows, "second")
    assert rows_of(table.read()) == [(1,), (2,)] and not table.holds("second")


def test_replace_does_not_delete_existing_files(spark, output_dir, numbers):
    table = TransactionalTable(spark, output_dir)
    table.replace(numbers(1))
    original_df = table.read()
    original_dirs = table.live_folders()
    Path(output_dir, "notes.txt").write_text("kept")
    table.replace(numbers(2))
    assert (rows_of(original_df), rows_of(table.read())) == ([(1,)], [(2,)])
    assert (
        table.obsolete_folders() == original_dirs
        and Path(output_dir, "notes.txt").exists()
    )


def test_uncommitted_write_is_not_obsolete_until_superseded(spark, output_dir, numbers):
    table = TransactionalTable(spark, output_dir)
    uncommitted_dir = f"{table.path}/{table.new_folder()}"
    numbers(1).write.parquet(uncommitted_dir)
    assert table.obsolete_folders() == []
    table.replace(numbers(2))
    assert table.obsolete_folders() == [uncommitted_dir]


def test_compaction_does_not_overwrite_concurrent_append(spark, output_dir, numbers):
    def merge_with_concurrent_append(df):
        TransactionalTable(spark, output_dir).append(numbers(2))
        return df

    TransactionalTable(spark, output_dir).append(numbers(1))
    with pytest.raises(FileExistsError):
        MergeOnReadTable(spark, output_dir, merge_with_concurrent_append).compact()
    assert rows_of(TransactionalTable(spark, output_dir).read()) == [(1,), (2,)]


def test_append_is_idempotent_per_batch_label(spark, output_dir, numbers):
    for label, value in [("a", 1), ("b", 2), ("a", 3)]:
        TransactionalTable(spark, output_dir).append(numbers(value), label)
    assert rows_of(TransactionalTable(spark, output_dir).read()) == [(1,), (2,)]


def test_append_replaces_only_existing_rows_matching_predicate(
    spark, output_dir, numbers
):
    table = TransactionalTable(spark, output_dir)
    table.append(numbers(None, 1, 5))
    table.append(numbers(6), replacing="id > 4")
    table.append(numbers(7))
    assert rows_of(table.read()) == [(None,), (1,), (6,), (7,)]


def test_compacting_pending_changes_preserves_batch_labels(spark, output_dir, numbers):
    table = MergeOnReadTable(
        spark, output_dir, lambda df: df.agg(F.sum("id").alias("id")), max_pending=2
    )
    for value in [1, 2, 4, 8, 16, 1]:
        table.apply(numbers(value), str(value))
    assert rows_of(table.read()) == [(31,)] and len(table.live_folders()) == 2


def test_small_changes_do_not_rewrite_large_base_table(spark, output_dir, numbers):
    table = MergeOnReadTable(spark, output_dir, lambda df: df.distinct(), max_pending=2)
    table.replace(spark.range(50_000))
    [base_dir] = table.live_folders()
    for value in [-1, 7, -2]:
        table.apply(numbers(value))
    assert table.live_folders()[:-1] == [base_dir] and table.read().count() == 50_002


def test_work_table_inserts_by_position_and_appends_by_name(spark, output_dir):
    reordered_df = spark.createDataFrame([(1, 2)], "b int, a int")
    with WorkTable(spark, output_dir, "pairs", "a bigint, b bigint") as table:
        assert spark.table(table.catalog_name).count() == 0
        table.insert(reordered_df)
        table.append(reordered_df)
    assert rows_of(table.read()) == [(1, 2), (2, 1)] and table.read().dtypes == [
        ("a", "bigint"),
        ("b", "bigint"),
    ]
    assert not spark.catalog.tableExists(table.catalog_name)


def test_work_table_is_not_committed_on_failure(
    spark, output_dir, numbers, failing_rows
):
    with WorkTable(spark, output_dir, "ids", "id bigint") as table:
        table.insert(numbers(1))
    with pytest.raises(Exception, match="stop"), WorkTable(
        spark, output_dir, "ids", "id bigint"
    ) as table:
        table.insert(numbers(2))
        table.insert(failing_rows)
    assert rows_of(table.read()) == [(1,)]
