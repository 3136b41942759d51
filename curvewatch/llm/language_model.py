"""Score texts with an n-gram language model of the corpus, evaluated as a weighted backoff automaton.

The model contains every training n-gram, so it grows with the corpus and is always kept distributed:

1. Texts are tokenized into batches of a few megabytes, which are checkpointed.
2. Each batch sends its distinct n-grams and their local training counts to hash-partitioned shards.
   Counts are pre-aggregated, so a batch sends each n-gram once regardless of its frequency.
3. Each shard sums the counts and replies to every batch with the totals for the n-grams it requested.
4. Each batch builds the part of the automaton reachable from its texts and scores them.

N-grams are identified by 63-bit hashes and shuffled as compressed arrays (see ``ngram_exchange``).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, struct
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from curvewatch.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Ngrams,
    count_ngrams,
    index_ngrams,
)
from curvewatch.llm.batches import limit_arrow_batches
from curvewatch.llm.bits import compress_integers, decompress_integers
from curvewatch.llm.columns import null_to_empty
from curvewatch.llm.ngram_exchange import (
    REQUEST_SCHEMA,
    Hop,
    answer_requests,
    repartition_and_group,
    plan_hops,
    unpack_reply_totals,
)
from curvewatch.sources.schemas import schema_of
from curvewatch.sources.workspace import checkpoint

# Limits on per-task memory and input size. They do not affect the scores.
BATCH_BYTES = 8 << 20
NGRAMS_PER_SHARD = 1 << 20
SHARDS_PER_TASK = 16

_SCORES_SCHEMA = schema_of(
    n_tokens=LongType(),
    n_known=LongType(),
    train_tokens=LongType(),
    base_score=DoubleType(),
    score=DoubleType(),
)


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    order: int = 2,
    smoothing: float = 50.0,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, and score all rows.

    Each text is tokenized into ASCII-lowercased words followed by an end token; an empty or null text yields
    only the end token. The result contains the ``keep`` columns and:

    - ``n_tokens``: the number of tokens, of which ``n_known`` occur in the training data;
    - ``train_tokens``: the total number of training tokens, N;
    - ``base_score``: the sum of log10((c + 1) / (N + V + 1)), for training count c and vocabulary size V;
    - ``score``: the log10 probability under an n-gram model of the given ``order`` that backs off to that base.

    Higher ``smoothing`` gives longer contexts less weight. Without training rows, both scores are 0. Duplicate rows
    are each counted and scored, empty input returns no rows, and output columns replace same-named ``keep`` columns.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    keep = [name for name in keep if name.lower() not in _SCORES_SCHEMA.names]
    is_training = coalesce(learn_from, lit(False))
    rows = docs.select(
        struct(*keep).alias("row"),
        null_to_empty(text).alias("text"),
        is_training.alias("learns"),
    )
    batches = _build_tokenized_batches(rows, order)
    n_ngrams, train_tokens = (
        total or 0
        for total in batches.agg(F.sum("n_ngrams"), F.sum("train_tokens")).first()
    )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, math.ceil(n_ngrams / NGRAMS_PER_SHARD))
    n_tasks = max(n_partitions, n_shards // SHARDS_PER_TASK)
    first_hop, *remaining_hops = plan_hops(n_shards)
    requests = batches.drop("rows").mapInArrow(
        partial(_request_totals, order, first_hop), REQUEST_SCHEMA
    )
    replies = checkpoint(answer_requests(requests, remaining_hops, n_tasks))
    vocab_size = replies.agg(F.sum("n_distinct")).first()[0] or 0

    def score_batch(batch: pa.Table, batch_replies: pa.Table) -> pa.Table:
        tokens, ngrams = _index_batch(batch, order)
        counts = _resolve_corpus_counts(ngrams, batch_replies)
        token_counts = counts[ngrams.levels[0]]
        unigram_probs = (token_counts + 1) / (train_tokens + vocab_size + 1)
        lengths = _text_lengths(tokens)
        sum_per_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
        scores = [
            lengths,
            sum_per_text((token_counts > 0)[tokens], dtype=np.int64),
            np.full(len(lengths), train_tokens),
            sum_per_text(np.log10(unigram_probs)[tokens]),
            sum_per_text(
                BackoffAutomaton(ngrams, counts, unigram_probs, smoothing).read(tokens)
            ),
        ]
        return pa.table(
            [pc.list_flatten(batch["rows"]), *scores],
            names=["row", *_SCORES_SCHEMA.names],
        )

    cogrouped = repartition_and_group(batches, "batch", n_tasks).cogroup(
        repartition_and_group(replies, "sender", n_tasks)
    )
    return cogrouped.applyInArrow(
        score_batch, StructType([rows.schema["row"], *_SCORES_SCHEMA])
    ).select("row.*", *_SCORES_SCHEMA.names)


def _build_tokenized_batches(rows: DataFrame, order: int) -> DataFrame:
    """Return one row per tokenized batch. The checkpoint keeps batch membership stable across recomputation."""
    limit_arrow_batches(rows.sparkSession)
    schema = schema_of(
        rows=ArrayType(rows.schema["row"].dataType),
        learns=BinaryType(),
        tokens=BinaryType(),
        token_hashes=BinaryType(),
        n_ngrams=LongType(),
        train_tokens=LongType(),
    )
    batches = rows.mapInArrow(
        lambda pieces: map(partial(_tokenize_batch, order), _coalesce_batches(pieces)),
        schema,
    )
    return checkpoint(batches.withColumn("batch", monotonically_increasing_id()))


def _coalesce_batches(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for record_batch in pieces:
        pending.append(record_batch)
        if sum(batch.nbytes for batch in pending) >= BATCH_BYTES:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _tokenize_batch(order: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = split_texts.flatten().filter(is_word).dictionary_encode()
    n_words = np.bincount(
        pc.list_parent_indices(split_texts).filter(is_word).to_numpy(),
        minlength=len(rows),
    )
    # Assign small token IDs to frequent words for better compression.
    by_frequency = np.argsort(-np.bincount(words.indices.to_numpy()), kind="stable")
    tokens = np.insert(
        np.argsort(by_frequency)[words.indices.to_numpy()] + 1,
        np.cumsum(n_words),
        END_TOKEN,
    )
    # Hash the end token as the empty string, which never occurs as a word.
    vocab = [
        b"",
        *words.dictionary.take(by_frequency).cast(pa.large_binary()).to_pylist(),
    ]
    is_training = rows["learns"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows["row"]),
            "learns": [compress_integers(is_training)],
            "tokens": [compress_integers(tokens)],
            "token_hashes": [
                compress_integers(
                    np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
                )
            ],
            "n_ngrams": [count_ngrams(tokens, order)],
            "train_tokens": [(n_words + 1)[is_training].sum()],
        }
    )


def _text_lengths(tokens: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(tokens == END_TOKEN), prepend=-1)


def _index_batch(
    batch: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, Ngrams]:
    """Return the tokens and n-gram index of a batch stored as a single-row table."""
    tokens = decompress_integers(batch["tokens"][0].as_py(), np.int32)
    train_mask = np.repeat(
        decompress_integers(batch["learns"][0].as_py(), np.bool), _text_lengths(tokens)
    )
    return tokens, index_ngrams(
        tokens,
        decompress_integers(batch["token_hashes"][0].as_py(), np.uint64),
        train_mask,
        order,
    )


def _sort_nodes_by_key(ngrams: Ngrams) -> np.ndarray:
    """Return the indices of all non-root nodes, sorted by key."""
    return np.argsort(ngrams.key[1:]) + 1


def _request_totals(
    order: int, hop: Hop, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        record_batch.slice(index, 1)
        for record_batch in pieces
        for index in range(len(record_batch))
    ):
        _, ngrams = _index_batch(batch, order)
        nodes = _sort_nodes_by_key(ngrams)
        yield hop.requests(
            batch["batch"][0].as_py(), ngrams.key[nodes], ngrams.count[nodes]
        )


def _resolve_corpus_counts(ngrams: Ngrams, replies: pa.Table) -> np.ndarray:
    counts = np.zeros(len(ngrams.key), np.int64)
    counts[_sort_nodes_by_key(ngrams)] = unpack_reply_totals(replies)
    return counts
