"""Tests for the corpus pipeline on a corpus seeded with low-quality documents and duplicates."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, isnull

import corpus_pipeline
from curvewatch.llm.queries import rule_verdicts
from curvewatch.sources.readers import SchemaError
from tests.llm.support import (
    documents,
    generate_corrupted_text,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_shuffle_write_bytes

CLEAN_DOCUMENTS = [
    (
        n,
        generate_prose(n, 60 + n),
        "en" if n % 10 else "de",
        "src0" if n % 3 else "src1",
        0,
    )
    for n in range(150)
]
CORRUPTED_DOCUMENTS = [
    (1_000 + n, generate_corrupted_text(n), "en", "src0", 0) for n in range(30)
]
# Deliberately corrupted in a way that the rule filters miss but the classifier can learn from the labels.
SPAM_DOCUMENTS = [
    (2_000 + n, "!!! ".join(split_words(generate_prose(2_000 + n))), "en", "src0", 0)
    for n in range(30)
]
DUPLICATE_DOCUMENTS = [
    (3_000 + n, CLEAN_DOCUMENTS[n % 5][1].replace(" ", "  ", n), "en", "src1", 0)
    for n in range(20)
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark,
        CLEAN_DOCUMENTS + CORRUPTED_DOCUMENTS + SPAM_DOCUMENTS + DUPLICATE_DOCUMENTS,
    ).write.parquet(f"{input_dir}/documents.parquet")
    labels = [
        (row[0], int(row in CLEAN_DOCUMENTS))
        for row in (CLEAN_DOCUMENTS + CORRUPTED_DOCUMENTS + SPAM_DOCUMENTS)[::2]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_expected_documents(spark, corpus_dir, output_dir):
    tokenized = corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    rule_filtered, classified, deduplicated, mixed = (
        sorted(
            corpus_pipeline.get_stage_table(spark, output_dir, name).read().collect()
        )
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert rule_filtered == CLEAN_DOCUMENTS + SPAM_DOCUMENTS + DUPLICATE_DOCUMENTS
    assert classified == CLEAN_DOCUMENTS + DUPLICATE_DOCUMENTS
    assert deduplicated == CLEAN_DOCUMENTS
    sample_counts = Counter(mixed)
    assert set(sample_counts) < set(CLEAN_DOCUMENTS) and {
        sample_counts[row] for row in CLEAN_DOCUMENTS if row[2:4] == ("de", "src1")
    } == {2}
    assert sorted(row.doc_id for row in tokenized) == [row.doc_id for row in mixed]
    assert all(
        row.reads_back and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )
    totals = (
        corpus_pipeline.count_rows_per_stage(spark, output_dir).groupBy().sum().first()
    )
    assert list(totals) == list(
        map(len, (rule_filtered, classified, deduplicated, mixed, tokenized))
    )
    report = {
        tuple(row.path[1:]): row
        for row in corpus_pipeline.build_mixture_report(spark, output_dir).collect()
    }
    for leaf, row in report.items():
        assert row.achieved == sum(
            len(split_words(sample.text)) for sample in mixed if sample[2:4] == leaf
        )
    assert report["de", "src1"].achieved < report["de", "src1"].target

    assert sorted(
        corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    ) == sorted(tokenized)
    tables = [
        corpus_pipeline.get_stage_table(spark, output_dir, name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert {table.manifest().version for table in tables} == {1}


def test_failed_run_resumes_and_appended_input_triggers_full_rerun(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir, started_stages = str(tmp_path), []
    documents(spark, CLEAN_DOCUMENTS[:9]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )

    def make_filter_stage(name, condition):
        def run_stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, run_stage

    def run_pipeline(last_condition):
        stages = [
            make_filter_stage("even", col("doc_id") % 2 == 0),
            make_filter_stage("last", last_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, input_dir, output_dir).collect()
        )

    with pytest.raises(Exception, match="stopped while writing"):
        run_pipeline(isnull(assert_true(col("doc_id") != 8, "stopped while writing")))
    assert run_pipeline(col("doc_id") > 2) == [4, 6, 8]
    assert started_stages == ["even", "last", "last"]

    documents(spark, CLEAN_DOCUMENTS[9:11]).write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    assert run_pipeline(col("doc_id") > 2) == [4, 6, 8, 10]
    assert started_stages[3:] == ["even", "last"]


def test_modified_file_with_same_size_triggers_full_rerun(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    pq.write_table(
        pa.table({"doc_id": [0], "quality": [1]}), tmp_path / "labels.parquet"
    )
    file_path = tmp_path / "documents.parquet/lang=en/part.parquet"
    file_sizes = set()
    file_path.parent.mkdir(parents=True)
    for text, n_tokens in [("hello", 1), ("a b c", 3)]:
        pq.write_table(
            pa.table({"doc_id": [0], "text": [text], "source": ["src0"]}),
            file_path,
            compression="none",
        )
        file_sizes.add(file_path.stat().st_size)
        assert (
            corpus_pipeline.run(spark, str(tmp_path), output_dir).first().n_tokens
            == n_tokens
        )
    assert len(file_sizes) == 1


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_every_file_requires_text_column_but_not_unused_columns(
    spark, tmp_path, file_format
):
    def append_file(*columns: str) -> None:
        df = spark.createDataFrame(
            [(1, generate_prose(1)), (2, None)], list(columns)
        ).coalesce(1)
        df.write.save(f"{tmp_path}/documents.{file_format}", file_format, "append")

    append_file("doc_id", "text")
    assert sorted(
        rule_verdicts(spark, str(tmp_path)).select("doc_id", "kept").collect()
    ) == [(1, True), (2, False)]
    append_file("doc_id", "content")
    with pytest.raises(SchemaError, match="lacks the column.* text"):
        rule_verdicts(spark, str(tmp_path))


def test_near_duplicate_removal_does_not_shuffle_text(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, corpus_dir)
    assert (
        sorted(deduplicated_df.collect())
        == CLEAN_DOCUMENTS + CORRUPTED_DOCUMENTS + SPAM_DOCUMENTS
        and get_shuffle_write_bytes(deduplicated_df) == 0
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()),
        "kept",
        "score",
        "statistics",
        "fingerprint",
        "epoch",
    )
    result = stage(spark, docs_df, corpus_dir).collect()
    if name == "bpe_encoding":
        assert len(result) == len(make_edge_case_documents()) and all(
            row.reads_back for row in result
        )
    else:
        assert result and set(result) <= set(docs_df.collect())
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
