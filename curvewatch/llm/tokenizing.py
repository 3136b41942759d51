"""A common interface for comparing pretrained SentencePiece and byte-level BPE tokenizers."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

from curvewatch.llm.bpe import PRETOKENIZE_PATTERN, Encoder, load_vocabulary

EncodeFunction = Callable[[list[str]], list[list[int]]]

# A task clears its token id cache once the cached words exceed this many characters in total.
REMEMBERED_CHARACTERS = 6_000_000

# SentencePiece represents a space with this character.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_SEPARATOR_PATTERN = re.compile(r" (?<=\S )(?=.)", re.DOTALL)
# The ``tiktoken`` regex engine overflows on a million spaces, so longer words fall back to the slower ``Encoder``.
_MAX_FAST_WORD_LENGTH = 100_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Tokenizer:
    """The bytes for each token id, and a factory that creates the encode function inside a task.

    Texts are encoded with a leading space, so the first word is treated like any other. Special token strings
    are treated as plain text. ``by_words`` indicates that words can be encoded independently, because no token
    extends from a word into the following space.
    """

    strings: Sequence[bytes]
    open_model: Callable[[], EncodeFunction]
    by_words: bool = False


class TextEncoder:
    """Encodes texts with several tokenizers in a task. If all are ``by_words``, only uncached words are encoded."""

    def __init__(self, tokenizers: Sequence[Tokenizer]):
        self._models = [tokenizer.open_model() for tokenizer in tokenizers]
        self._by_words = all(tokenizer.by_words for tokenizer in tokenizers)
        self._forget()

    def encode(self, texts: Sequence[str]) -> list[pa.ListArray]:
        """Return one array per tokenizer containing the token ids of each text."""
        if self._n_characters > REMEMBERED_CHARACTERS:
            self._forget()
        segments = [
            _WORD_SEPARATOR_PATTERN.split(text) if self._by_words else [text]
            for text in texts
        ]
        cache_indices = np.fromiter(
            map(self._numbers.__getitem__, chain.from_iterable(segments)), np.int64
        )
        uncached = list(
            islice(reversed(self._numbers), len(self._numbers) - len(self._ids[0]))
        )[::-1]
        self._ids = [
            pa.concat_arrays([ids, pa.array(model(uncached), _TOKEN_IDS_TYPE)])
            for ids, model in zip(self._ids, self._models)
        ]
        self._n_characters += sum(map(len, uncached))
        text_offsets = np.cumsum([0, *map(len, segments)])
        ids_per_segment = [ids.take(cache_indices) for ids in self._ids]
        return [
            pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            for ids in ids_per_segment
        ]

    def _forget(self) -> None:
        self._numbers, self._n_characters = defaultdict(count().__next__), 0
        self._ids = [pa.array([], _TOKEN_IDS_TYPE) for _ in self._models]


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a SentencePiece ``.model``, which must add the leading space itself, or a byte-level BPE JSON file."""
    return (
        _load_sentencepiece(Path(path).read_bytes())
        if Path(path).suffix == ".model"
        else _load_byte_level_bpe(Path(path))
    )


def _load_byte_level_bpe(path: Path) -> Tokenizer:
    vocabulary = load_vocabulary(path)
    if any(prev_id >= next_id for prev_id, next_id in pairwise(vocabulary.merged_ids)):
        raise ValueError(f"The ids of {path} are not in the order of its merges")

    def open_model() -> EncodeFunction:
        ranks = {
            vocabulary.strings[token_id]: token_id
            for token_id in (*vocabulary.byte_ids, *vocabulary.merged_ids)
        }
        encode_fast = tiktoken.Encoding(
            path.stem,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
        encode_fallback = Encoder(vocabulary, match_special=False).encode
        return lambda texts: [
            (
                encode_fast(" " + text)
                if len(text) <= _MAX_FAST_WORD_LENGTH
                else np.frombuffer(encode_fallback(" " + text), "<i4").tolist()
            )
            for text in texts
        ]

    return Tokenizer(vocabulary.strings, open_model, by_words=True)


def _load_sentencepiece(model_proto: bytes) -> Tokenizer:
    processor = SentencePieceProcessor(model_proto=model_proto)
    strings = []
    for token_id in range(len(processor)):
        piece = processor.id_to_piece(token_id)
        is_byte = processor.is_byte(token_id)
        strings.append(
            bytes([int(piece.strip("<>"), 16)])
            if is_byte
            else piece.replace(_SPACE_MARK, " ").encode()
        )
    return Tokenizer(
        strings,
        lambda: partial(
            SentencePieceProcessor(model_proto=model_proto).encode, num_threads=1
        ),
        by_words=not any(re.search(b"[^ ] ", token) for token in strings),
    )
