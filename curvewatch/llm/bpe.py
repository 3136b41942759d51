"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are encoded within their partitions, without a shuffle. Only the vocabulary is shipped to tasks, and its
size does not depend on the data.
"""

import heapq
import json
import re
import struct
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType

from curvewatch.llm.batches import limit_arrow_batches
from curvewatch.llm.columns import null_to_empty, with_struct_fields
from curvewatch.sources.schemas import schema_of

# Splits text into pieces (pre-tokens) as byte-level tokenizers do. Merges never cross piece boundaries.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits added after Unicode 16. The ``tokenizers`` library treats them as symbols.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Limits of the per-task token id cache: number of pieces, and characters per piece.
REMEMBERED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32

_NO_SYMBOL = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: id to bytes, byte to id, pair to merge rank, rank to merged id, and special token to id."""

    strings: Sequence[bytes]
    byte_ids: Sequence[int]
    ranks: Mapping[tuple[int, int], int]
    merged_ids: Sequence[int]
    special_ids: Mapping[str, int]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE model from a JSON file of the ``tokenizers`` library."""
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    ids = model["vocab"]
    alphabet = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    special_ids = {token["content"]: token["id"] for token in added}
    id_to_bytes = {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in ids.items()
        if token not in special_ids
    }
    id_to_bytes |= {idx: token.encode() for token, idx in special_ids.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Vocabulary(
        strings=[id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
        byte_ids=[ids[char] for char in alphabet],
        ranks={
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[ids[left + right] for left, right in merges],
        special_ids=special_ids,
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    match_special: bool = True,
    packed: bool = False,
    read_back: bool = False,
) -> DataFrame:
    """Tokenize a text column, adding ``token_ids`` and ``n_tokens``. Empty or null text produces no tokens.

    The ids are an array or, with ``packed``, a buffer of little-endian 32-bit integers that training data loaders
    can memory-map. Special tokens are encoded as their ids unless ``match_special`` is false. With ``read_back``,
    the ids are also decoded in the same pass into a ``decoded`` column. Duplicate rows are each encoded, empty
    input gives empty output, and existing columns with the same names are overwritten.
    """
    limit_arrow_batches(docs.sparkSession)
    schema = schema_of(
        token_ids=BinaryType() if packed else ArrayType(IntegerType()),
        n_tokens=LongType(),
    )
    if read_back:
        schema.add("decoded", StringType())

    @arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, match_special)
        decoder = Decoder(vocabulary)
        for texts in batches:
            encoded = [encoder.encode(value) for value in texts.to_pylist()]
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), "<i4")
            )
            columns = [
                pa.array(encoded, pa.binary()) if packed else ids,
                np.diff(offsets),
            ]
            yield pa.StructArray.from_arrays(
                [*columns, decoder.decode(ids)] if read_back else columns, schema.names
            )

    return with_struct_fields(docs, encode(make_valid_utf8(null_to_empty(text))))


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode an array column of token ids into a ``decoded`` text column.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batches(docs.sparkSession)

    @arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(vocabulary).decode, batches)

    return docs.withColumn(
        "decoded", decode(coalesce(col(token_ids).cast("array<long>"), F.array()))
    )


def merge_symbols(data: bytes, vocabulary: Vocabulary) -> list[int]:
    """Return the token ids of one piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Symbols are stored in a doubly linked list and candidate pairs in a heap, so n bytes take O(n log n) time.
    Each heap entry packs rank and position into one integer, which limits the cost of multi-megabyte pieces.
    Entries invalidated by a merge are deleted lazily: they stay in the heap and are skipped when popped.
    """
    get_rank, size = vocabulary.ranks.get, len(data)
    # A single sentinel follows the last symbol and, at index -1, also precedes the first.
    symbols = [*map(vocabulary.byte_ids.__getitem__, data), _NO_SYMBOL]
    prev_links = array("i", range(-1, size))
    next_links = array("i", range(1, size + 1))
    heap = [
        rank * size + left
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), size)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged_id = vocabulary.merged_ids[rank]
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        symbols[left], symbols[right] = merged_id, _NO_SYMBOL
        next_links[left], prev_links[next_pos] = next_pos, left
        if (rank := get_rank((symbols[prev_pos], merged_id))) is not None:
            heapq.heappush(heap, rank * size + prev_pos)
        if (rank := get_rank((merged_id, symbols[next_pos]))) is not None:
            heapq.heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Encoder(dict):
    """BPE encoder that caches packed token ids by piece and runs merges only on a cache miss."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool = True):
        self._vocabulary = vocabulary
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        char_ranges = re.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS
        )
        # Check a single broad range first so that the regex scans ordinary text quickly.
        self._newer = re.compile(
            f"[{char_ranges[0]}-{char_ranges[-1]}](?<=[{char_ranges}])"
        )
        special_tokens = (
            sorted(vocabulary.special_ids, key=len, reverse=True)
            if match_special
            else []
        )
        self._special = (
            regex.compile(f"({'|'.join(map(regex.escape, special_tokens))})")
            if special_tokens
            else None
        )

    def __missing__(self, piece: str) -> bytes:
        ids = merge_symbols(piece.encode(), self._vocabulary)
        encoded = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        """Encode text into token ids, packed as little-endian 32-bit integers."""
        parts = self._special.split(text) if self._special else [text]
        parts[1::2] = [
            struct.pack("<I", self._vocabulary.special_ids[token])
            for token in parts[1::2]
        ]
        parts[::2] = [
            b"".join(map(self.__getitem__, self._pieces(plain_text)))
            for plain_text in parts[::2]
        ]
        return b"".join(parts)

    def _pieces(self, text: str) -> list[str]:
        masked_text, n_masked = self._newer.subn("?", text)
        if not n_masked:
            return self._piece.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._piece.finditer(masked_text)
        ]


class Decoder:
    """BPE decoder that concatenates the byte strings of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = len(vocabulary.strings)
        self._strings = pa.array([*vocabulary.strings, b""], pa.binary())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids = token_ids.values.fill_null(self._unknown).to_numpy()
        token_bytes = self._strings.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(token_ids.offsets, token_bytes), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


def _bytes_to_unicode() -> list[str]:
    """Return the character for each byte in tokenizer files: visible Latin-1 as is, all others from U+0100 onward."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]
