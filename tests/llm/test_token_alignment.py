"""Test token alignment against a reference implementation built on ``tokenizers`` and ``sentencepiece``."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, batched, pairwise, product

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from curvewatch.llm import queries, tokenizing
from curvewatch.llm.token_alignment import (
    DETAIL_COLUMN_TYPES,
    TOTAL_COLUMNS,
    TokenAlignment,
)
from curvewatch.llm.tokenizing import TextEncoder, load_tokenizer
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import rows_of

A_FILE = queries.VOCABULARY_FILE
B_FILE = queries.SENTENCEPIECE_FILE
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes that a byte-level vocabulary maps to their own code point. All others map to code points starting at 256.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CODEPOINT_TO_BYTE = dict(
    zip(
        [*PRINTABLE_BYTES, *range(256, 324)],
        [*PRINTABLE_BYTES, *sorted(set(range(256)) - set(PRINTABLE_BYTES))],
    )
)


@cache
def libraries():
    a_tokenizer = tokenizers.Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(A_FILE))
    )
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=str(queries.resolve_tokenizer_path(B_FILE))
    )


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [
        bytes(
            CODEPOINT_TO_BYTE[ord(character)]
            for character in a_tokenizer.id_to_token(token_id)
        )
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if piece.startswith("<0x")
            else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    b_stops = {
        offset: stop
        for stop, offset in enumerate(accumulate(map(len, b_bytes), initial=0))
    }
    boundaries = [
        (stop, b_stops[offset])
        for stop, offset in enumerate(accumulate(map(len, a_bytes), initial=0))
        if offset in b_stops
    ]
    return [
        (a_ids[start[0] : stop[0]], b_ids[start[1] : stop[1]])
        for start, stop in pairwise(boundaries)
    ]


def reference_agreement(rows) -> Counter:
    alignments = [(row[0], reference_alignment_groups(row[1])) for row in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in alignments for a, b in groups)
    max_count_by_b_id = Counter()
    for (_, b_id), count in link_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    expected = Counter()
    for doc_id, groups in alignments:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(
            link_counts[link] == max_count_by_b_id[link[1]] for link in links
        ), sum(link_counts[link] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected[doc_id, *token_counts, len(groups), len(links), *scores, digest] += 1
    return expected


@pytest.fixture(scope="module")
def pair():
    return [
        load_tokenizer(queries.resolve_tokenizer_path(name))
        for name in (A_FILE, B_FILE)
    ]


def test_per_word_encoding_matches_reference_token_ids(pair, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHARACTERS", 2_000)
    texts = [
        "".join(parts)
        for parts in product([" ", "\n", "\xa0", "\x1c", "a", "'s", "1", "."], repeat=5)
    ]
    texts += [
        "".join(
            f"a{chr(codepoint)}1 "
            for codepoint in range(0, 0x34000, 7)
            if not 0xD800 <= codepoint < 0xE000
        )
    ]
    texts += [" " * 1_100_000 + "a", "a"]
    encoder, (a_tokenizer, b_tokenizer) = TextEncoder(pair), libraries()
    for batch in map(list, batched(texts, 100)):
        expected = [
            [
                a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
                for text in batch
            ],
            b_tokenizer.encode(batch),
        ]
        assert [ids.to_pylist() for ids in encoder.encode(batch)] == expected
    assert all(tokenizer.by_words for tokenizer in pair) and encoder.encode(
        ["a"]
    ) == encoder.encode(["a"])


def test_tokenizer_agreement_matches_reference_on_sample_data(spark, sample_root):
    table = pq.read_table(sample_root / "sf0.001/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert Counter(
        rows_of(queries.tokenizer_agreement(spark, str(sample_root / "sf0.001")))
    ) == reference_agreement(rows)


def test_tokenizer_agreement_matches_reference_on_edge_cases(spark):
    edge_case_texts = [
        f"a{WORD_BOUNDARY_MARKER}b",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "  two  spaces  ",
        " ",
        "\n",
        "12345 🦀🦀",
    ]
    rows = [*make_edge_case_documents(), *enumerate(edge_case_texts, 200)]
    result = Counter(
        rows_of(
            queries.tokenizer_agreement(spark, {"documents": documents(spark, rows)})
        )
    )
    assert result == reference_agreement(rows) and (200, 0, 0, 0, 0, 0, 0, "") in result


def test_ids_and_stops_reconstruct_groups_with_small_blocks(spark, pair):
    texts = dict(
        enumerate(
            [
                "unbelievable tokenization",
                None,
                "the cat, the hat",
                "日本語 42",
                f"{WORD_BOUNDARY_MARKER}",
                "the end",
            ]
        )
    )
    docs = add_conflicting_columns(documents(spark, texts.items()), "kept", "N_A")
    alignment = TokenAlignment(
        docs, *pair, keep=["doc_id", "kept", "N_A", "`a.b`"], block_bytes=20
    )
    result = alignment.documents(list(DETAIL_COLUMN_TYPES))
    pair_counts = {row[:2]: row["count"] for row in alignment.pairs.collect()}
    assert result.columns == [
        "doc_id",
        "kept",
        "a.b",
        *TOTAL_COLUMNS,
        *DETAIL_COLUMN_TYPES,
    ]
    assert pair_counts == Counter(
        (a[-1], b[-1])
        for text in texts.values()
        for a, b in reference_alignment_groups(text)
    )
    for row in result.collect():
        a_groups = [
            row.a_ids[start:stop] for start, stop in pairwise([0, *row.a_stops])
        ]
        b_groups = [
            row.b_ids[start:stop] for start, stop in pairwise([0, *row.b_stops])
        ]
        assert (
            list(zip(a_groups, b_groups))
            == reference_alignment_groups(texts[row.doc_id])
            and row.kept == "mine"
        )
        assert row.link_counts == [
            pair_counts[a[-1], b[-1]] for a, b in zip(a_groups, b_groups)
        ]
    for a_id, b_id in pair_counts:
        shorter, longer = sorted(
            [pair[0].strings[a_id], pair[1].strings[b_id]], key=len
        )
        assert longer.endswith(shorter)


def test_handles_invalid_utf8_and_empty_input(spark, pair):
    # The 0xFF byte deliberately makes this text invalid UTF-8.
    invalid_docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert rows_of(TokenAlignment(invalid_docs, *pair).documents(["groups"])) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]
    assert TokenAlignment(invalid_docs.limit(0), *pair).documents().collect() == []
