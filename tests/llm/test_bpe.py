"""Test BPE encoding and decoding against the ``tokenizers`` library as a reference."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from curvewatch.llm import bpe
from curvewatch.llm.bpe import (
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
    load_vocabulary,
    merge_symbols,
)
from curvewatch.llm.queries import VOCABULARY_FILE, load_standard_vocabulary
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def encode_to_ids(encoder: Encoder, text: str) -> list[int]:
    return np.frombuffer(encoder.encode(text), "<u4").tolist()


def test_merges_lowest_rank_first_and_skips_stale_pairs():
    a, b, c, bc, ab, aa = range(6)
    tiny_vocabulary = Vocabulary(
        [], {97: a, 98: b, 99: c}, {(b, c): 0, (a, b): 1, (a, a): 2}, [bc, ab, aa], {}
    )
    assert merge_symbols(b"abc", tiny_vocabulary) == [a, bc]
    assert merge_symbols(b"aaaab", tiny_vocabulary) == [aa, a, ab]
    assert merge_symbols(b"", tiny_vocabulary) == []


def test_edge_case_encoding_matches_reference(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 50)
    rng = random.Random(6)
    encoder = Encoder(vocabulary)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 \x00'sStld1²é日😀.<|",
        "  ",
        "the",
        "'ll",
        "é",
        "<|endoftext|>",
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert (
            encode_to_ids(encoder, text)
            == library.encode(text, add_special_tokens=False).ids
        )
    assert len(encoder) <= 50


def test_unicode_tokenization_matches_reference(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        encode_to_ids(Encoder(vocabulary), text)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_special_token_matching_can_be_disabled(vocabulary):
    assert encode_to_ids(Encoder(vocabulary), "<|endoftext|>") == [50_256]
    assert 50_256 not in encode_to_ids(
        Encoder(vocabulary, match_special=False), "<|endoftext|>"
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip(spark, vocabulary, library, packed):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "n_tokens"
    )
    encoded = encode_texts(docs, vocabulary, packed=packed, read_back=True).collect()
    assert [row[:5] for row in encoded] == make_edge_case_documents()
    for row in encoded:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == (
            np.array(expected, "<u4").tobytes() if packed else expected
        )
        assert (row.n_tokens, row.decoded, row["_record"]) == (
            len(expected),
            row.text or "",
            "mine",
        )
    assert encode_texts(documents(spark, []), vocabulary, packed=packed).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(7)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(n % 9)]
        for n in range(500)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode_tokens(df, vocabulary).collect()]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
