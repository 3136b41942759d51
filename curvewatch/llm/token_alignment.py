"""Align the output of two tokenizers on the same texts, for cross-tokenizer distillation or model transfer.

A token from A and a token from B are *linked* when they end at the same byte offset. Links split the text into
*groups* that both tokenizers cover with whole tokens. Tasks find links in Arrow by flattening the id lists,
computing cumulative token lengths per document, and hash-joining both sides on document and end offset. Each
task pre-aggregates its id pair counts, and only those counts are shuffled. Texts are tokenized once; the ids
are checkpointed to shared storage as compressed blocks until the corpus-wide counts are available.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct
from pyspark.sql.types import StructField, StructType

from curvewatch.llm.batches import split_batch_by_size
from curvewatch.llm.columns import null_to_empty
from curvewatch.llm.tokenizing import TextEncoder, Tokenizer
from curvewatch.sources.workspace import checkpoint

# Texts are aligned in blocks of about this many bytes. A longer text gets its own block.
BLOCK_BYTES = 1 << 19

# Per-document output columns: totals are always included, and details are optional.
TOTAL_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
DETAIL_COLUMN_TYPES = {
    **dict.fromkeys(("a_ids", "b_ids", "a_stops", "b_stops"), "array<int>"),
    "link_counts": "array<long>",
    "groups": "string",
}

_SIDES = ("a", "b")
_PAIR_KEY = ["a_id", "b_id"]


class TokenAlignment:
    """Alignment of two tokenizers on every text in a DataFrame, passing through the columns in ``keep``.

    ``pairs`` holds each linked ``a_id`` and ``b_id`` with its corpus-wide ``count``. ``is_best`` flags the highest
    count per ``b_id``, including ties. When two tokens end at the same offset, one is a suffix of the other, so
    the size of ``pairs`` is bounded by the byte size of the two vocabularies, regardless of corpus size.

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers, as with
    invalid UTF-8. Each input row, including duplicates, is counted and produces one output row. Empty input
    produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        a: Tokenizer,
        b: Tokenizer,
        text: str = "text",
        keep: Sequence[str] = ("doc_id",),
        block_bytes: int = BLOCK_BYTES,
    ):
        if not keep or block_bytes < 1:
            raise ValueError(
                "keep must name a column, and block_bytes must be positive"
            )
        texts = docs.select(
            struct(*keep).alias("kept"),
            null_to_empty(text).cast("binary").alias("text"),
        )
        align = partial(_align_partition, (a, b), block_bytes)
        aligned = checkpoint(
            texts.mapInArrow(align, "block binary, a_id int, b_id int, count long")
        )
        pair_counts = (
            aligned.filter(isnull("block"))
            .groupBy(_PAIR_KEY)
            .agg(F.sum("count").alias("count"))
        )
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        self.pairs = checkpoint(
            pair_counts.withColumn("is_best", col("count") == max_count)
        )
        self._blocks = aligned.filter(isnotnull("block")).select("block")
        self._kept = texts.schema["kept"].dataType
        self._n_ids = max(len(a.strings), len(b.strings))

    def documents(self, details: Sequence[str] = ()) -> DataFrame:
        """Return the passthrough columns, ``TOTAL_COLUMNS`` and the requested columns of ``DETAIL_COLUMN_TYPES``.

        Computed columns replace passthrough columns of the same name. ``n_best`` counts the links whose pair
        ``is_best``, and ``count_sum`` is the sum of all ``link_counts``. Group k ends before index ``a_stops[k]`` of
        ``a_ids``, and likewise for B. ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``.
        """
        if unknown := set(details) - set(DETAIL_COLUMN_TYPES):
            raise ValueError(f"Unknown detail(s): {', '.join(sorted(unknown))}")
        column_types = dict.fromkeys(TOTAL_COLUMNS, "long") | {
            name: DETAIL_COLUMN_TYPES[name] for name in details
        }
        result_schema = StructType.fromDDL(
            ", ".join(map(" ".join, column_types.items()))
        )
        describe = partial(
            _describe_partition,
            self.pairs.toArrow().combine_chunks(),
            self._n_ids,
            list(column_types),
        )
        doc_stats = self._blocks.mapInArrow(
            describe, StructType([StructField("kept", self._kept), *result_schema])
        )
        passthrough = [
            col("kept")[name].alias(name)
            for name in self._kept.names
            if name.lower() not in column_types
        ]
        return doc_stats.select(*passthrough, *column_types)


def token_ends(ids: pa.ListArray, strings: pa.Array, side: str) -> pa.Table:
    """Return each token's ``document``, end byte offset in that document, id and index in the flattened tokens."""
    tokens = pc.list_flatten(ids)
    doc_indices = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(
        pc.binary_length(strings).cast(pa.int64()).take(tokens)
    )
    doc_offsets = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(
        ids.offsets[:-1]
    )
    ends = pc.subtract(cumulative_bytes, doc_offsets.take(doc_indices))
    positions = np.arange(len(tokens), dtype=np.int32)
    columns = [doc_indices.cast(pa.int32()), ends.cast(pa.int32()), tokens, positions]
    return pa.table(columns, names=["document", "end", f"{side}_id", f"{side}_place"])


def _align_partition(
    tokenizers: Sequence[Tokenizer], block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's aligned blocks as they are completed, followed by its token pair counts."""
    encoder = TextEncoder(tokenizers)
    strings = [pa.array(tokenizer.strings, pa.binary()) for tokenizer in tokenizers]
    schema = pa.schema(
        {
            "block": pa.binary(),
            "a_id": pa.int32(),
            "b_id": pa.int32(),
            "count": pa.int64(),
        }
    )
    counts = schema.remove(0).empty_table()
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            texts = [
                data.decode(errors="replace") for data in chunk["text"].to_pylist()
            ]
            ids = _clear_lossy_encodings(chunk["text"], encoder.encode(texts), strings)
            a_ends, b_ends = map(token_ends, ids, strings, _SIDES)
            links = a_ends.join(
                b_ends, ["document", "end"], join_type="inner", use_threads=False
            )
            counts = _aggregate_by_pair(
                pa.concat_tables([counts, _aggregate_by_pair(links, [], "count_all")]),
                "count",
                "sum",
            )
            yield pa.RecordBatch.from_pylist(
                [{"block": _pack_block(chunk["kept"], ids, strings, links)}], schema
            )
    yield from counts.add_column(
        0, "block", pa.nulls(len(counts), pa.binary())
    ).to_batches()


def _clear_lossy_encodings(
    texts: pa.Array, ids: Sequence[pa.ListArray], strings: Sequence[pa.Array]
) -> list[pa.ListArray]:
    expected, is_lossless = pc.binary_join_element_wise(b"", texts, b" "), pc.not_equal(
        texts, b""
    )
    for id_lists, vocabulary in zip(ids, strings):
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                id_lists.offsets, vocabulary.take(id_lists.values)
            ),
            b"",
        )
        is_lossless = pc.and_(is_lossless, pc.equal(decoded, expected))
    return [
        pc.if_else(is_lossless, id_lists, pa.scalar([], id_lists.type))
        for id_lists in ids
    ]


def _aggregate_by_pair(table: pa.Table, column: str | list, agg_func: str) -> pa.Table:
    return (
        table.group_by(_PAIR_KEY, use_threads=False)
        .aggregate([(column, agg_func)])
        .rename_columns([*_PAIR_KEY, "count"])
    )


def _pack_block(
    passthrough: pa.Array,
    ids: Sequence[pa.ListArray],
    strings: Sequence[pa.Array],
    links: pa.Table,
) -> bytes:
    """Serialize a block as compressed Arrow IPC, with ids in the narrowest type and an end-of-group flag per token."""
    columns = {"kept": passthrough}
    for side, id_lists, vocabulary in zip(_SIDES, ids, strings):
        is_group_end = np.zeros(len(id_lists.values), bool)
        is_group_end[links[f"{side}_place"].to_numpy()] = True
        columns[f"{side}_ids"] = id_lists.cast(
            pa.list_(pa.from_numpy_dtype(np.min_scalar_type(len(vocabulary))))
        )
        columns[f"{side}_closes"] = pa.ListArray.from_arrays(
            id_lists.offsets, is_group_end
        )
    block = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _describe_partition(
    pairs: pa.Table, n_ids: int, names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    for packed in (packed for batch in batches for packed in batch["block"]):
        reader = pa.ipc.open_stream(
            packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        yield _describe_block(reader.read_next_batch(), pairs, id_strings, names)


def _describe_block(
    block: pa.RecordBatch, pairs: pa.Table, id_strings: pa.Array, names: Sequence[str]
) -> pa.RecordBatch:
    a, b = (
        _TokenizerBlock(block[f"{side}_ids"], block[f"{side}_closes"])
        for side in _SIDES
    )
    offsets = a.group_offsets
    links = pa.table(
        {
            "a_id": a.linked_ids(),
            "b_id": b.linked_ids(),
            "place": np.arange(offsets[-1], dtype=np.int32),
        }
    )
    scored = links.join(pairs, _PAIR_KEY, join_type="inner", use_threads=False)
    counts, is_best = np.zeros((2, len(links)), np.int64)
    positions = scored["place"].to_numpy()
    counts[positions], is_best[positions] = (
        scored["count"].to_numpy(),
        scored["is_best"].to_numpy(),
    )

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])

    def format_groups() -> pa.Array:
        group_strings = pc.binary_join_element_wise(
            a.written_groups(id_strings), b.written_groups(id_strings), "|"
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, group_strings), ";")

    # Tokens are never empty, so every group ends with exactly one link.
    column_builders = {
        "n_a": a.n_tokens,
        "n_b": b.n_tokens,
        "n_groups": lambda: np.diff(offsets),
        "n_links": lambda: np.diff(offsets),
        "n_best": lambda: sum_per_document(is_best),
        "count_sum": lambda: sum_per_document(counts),
        "a_ids": lambda: a.ids,
        "b_ids": lambda: b.ids,
        "a_stops": a.stops_per_document,
        "b_stops": b.stops_per_document,
        "link_counts": lambda: pa.ListArray.from_arrays(offsets, counts),
        "groups": format_groups,
    }
    return pa.record_batch(
        {"kept": block["kept"]} | {name: column_builders[name]() for name in names}
    )


class _TokenizerBlock:
    """One tokenizer's output for a block. ``stops`` holds group end offsets into the block's flattened tokens."""

    def __init__(self, ids: pa.ListArray, is_group_end: pa.ListArray):
        self.ids = ids.cast(pa.list_(pa.int32()))
        self.stops = (
            np.flatnonzero(is_group_end.values.to_numpy(zero_copy_only=False)) + 1
        )
        self._offsets = self.ids.offsets.to_numpy().astype(np.int64)

    @cached_property
    def group_offsets(self) -> np.ndarray:
        return np.searchsorted(self.stops, self._offsets, side="right")

    def n_tokens(self) -> np.ndarray:
        return np.diff(self._offsets)

    def linked_ids(self) -> pa.Array:
        return self.ids.values.take(self.stops - 1)

    def stops_per_document(self) -> pa.ListArray:
        stops = self.stops - np.repeat(self._offsets[:-1], np.diff(self.group_offsets))
        return pa.ListArray.from_arrays(self.group_offsets, stops.astype(np.int32))

    def written_groups(self, id_strings: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], self.stops])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, id_strings.take(self.ids.values)), ","
        )
