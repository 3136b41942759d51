"""Test the jobs on sample data against equivalent SQL or reference libraries."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from curvewatch.llm import crosscheck, queries
from tests.llm.test_simhash import (
    reference_near_pairs,
    reference_connected_components,
    reference_simhash,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def texts(sample_root) -> dict[int, str]:
    table = pq.read_table(sample_root / "sf0.001/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


@pytest.fixture
def run(spark, sample_root):
    return lambda job: job(spark, str(sample_root / "sf0.001"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.url_verdicts, crosscheck.URL_VERDICTS_SQL),
        (queries.language_model_scores, crosscheck.UNIGRAM_SCORES_SQL),
        (queries.rule_verdicts, crosscheck.RULE_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_crosscheck_sql(run, sample_root, texts, job, sql):
    held_out_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    with duckdb.connect() as connection:
        connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        for name in ("documents", "pages"):
            connection.read_parquet(
                str(sample_root / f"sf0.001/{name}.parquet")
            ).create_view(name)
        assert_same_rows(run(job).drop("score"), connection.sql(sql).to_arrow_table())


def test_near_duplicate_groups(run, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        reference_near_pairs(np.array(list(fingerprints.values()), np.uint64), 2)
    )
    min_id_by_root = {
        roots.get(fingerprint, fingerprint): doc_id
        for doc_id, fingerprint in reversed(fingerprints.items())
    }
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min_id_by_root[roots.get(fingerprint, fingerprint)],
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert rows_of(run(queries.near_duplicate_groups)) == expected and len(
        min_id_by_root
    ) < len(texts)


def test_shard_manifest(run, texts):
    rows = rows_of(run(queries.shard_manifest))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert Counter(row[4] for row in rows) == Counter(
        position % 16 for position in range(len(texts))
    )


def test_token_digests(run, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert rows_of(run(queries.token_digests)) == expected


def test_default_mixture_matches_target_weights_given_enough_data(spark, sample_root):
    mixture = (
        queries.mixed_documents(spark, str(sample_root / "sf0.1"), budget=800_000)
        .toArrow()
        .to_pandas()
    )
    for column, weights in {
        "domain": queries.DOMAIN_WEIGHTS,
        "lang": queries.LANGUAGE_WEIGHTS,
    }.items():
        assert dict(
            mixture.groupby(column)["n_tokens"].sum() / 800_000
        ) == pytest.approx(weights, abs=0.02)
