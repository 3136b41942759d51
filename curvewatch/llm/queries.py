"""Jobs that each apply one text operator to a full dataset, using production settings."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from curvewatch.llm.bpe import Vocabulary, encode_texts, load_vocabulary
from curvewatch.llm.chat_format import INSTRUCT, format_conversations, extract_loss_text
from curvewatch.llm.columns import count_words, null_to_empty
from curvewatch.llm.digests import EMPTY_SHA256, digest_sorted_ids
from curvewatch.llm.fingerprints import (
    signature_to_hex,
    estimate_similarity,
    compute_signatures,
    compute_version_signatures,
    word_counts,
)
from curvewatch.llm.language_model import score_texts
from curvewatch.llm.minhash import group_similar_texts
from curvewatch.llm.mixing import MixtureLevel, Mixture
from curvewatch.llm.prefix_trie import PrefixTrie, build_prefix_trie
from curvewatch.llm.quality_classifier import (
    GaussianDiscriminant,
    compute_class_moments,
    extract_example_statistics,
    text_statistics,
)
from curvewatch.llm.quality_rules import (
    MAX_REPEATED_PERCENT,
    MIN_WORDS,
    apply_quality_rules,
)
from curvewatch.llm.resemblance import MinHashSimilarity
from curvewatch.llm.sharding import shuffle_into_shards
from curvewatch.llm.simhash import group_near_duplicates
from curvewatch.llm.tables import (
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    SOURCED_DOCUMENTS,
    is_held_out,
)
from curvewatch.llm.token_alignment import TOTAL_COLUMNS, TokenAlignment
from curvewatch.llm.tokenizing import load_tokenizer
from curvewatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.workspace import checkpoint

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Standard mixture settings. Documents have no domain column, so it is derived from the source: crawl or curated.
CRAWL_SOURCES = ("src0",)
DOMAIN_WEIGHTS = {"crawl": 0.2, "curated": 0.8}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05

MIN_QUALITY_SCORE = 0.7
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
VOCABULARY_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def standard_levels() -> list[MixtureLevel]:
    """Return the standard mixture levels: domain, language and source. Sources within a language have equal weight."""
    domain = when(col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from the tokenizer directory."""
    return load_vocabulary(resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))


def fit_quality_model(
    docs: DataFrame, statistics: Column, data_dir: str
) -> GaussianDiscriminant:
    """Fit the quality classifier on document ``statistics``, excluding held-out labels."""
    train_labels = read_dataset(docs.sparkSession, data_dir, LABELS).filter(
        ~is_held_out("doc_id", QUALITY_FOLDS)
    )
    return GaussianDiscriminant(
        compute_class_moments(
            extract_example_statistics(docs, statistics, train_labels), train_labels
        )
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Return the allow/block verdict and matching rule for each web page."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in rules])
    rules_df = spark.range(1, numPartitions=1).select(
        inline(
            rules_array.cast(
                "array<struct<host: string, path: string, verdict: string>>"
            )
        )
    )
    return apply_url_rules(read_dataset(spark, data_dir, PAGES), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained without the held-out documents."""
    docs = read_dataset(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", is_held_out("doc_id", LANGUAGE_MODEL_FOLDS)
    )
    return score_texts(
        docs, learn_from=~col("held_out"), keep=["doc_id", "held_out"], order=order
    )


def compute_round_trip_checksums(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and compute checksums of the parsed turns and the loss text."""
    formatted = col("formatted")
    parsed_conversations = format_conversations(turns).withColumns(
        {
            "turns": INSTRUCT.parse(formatted),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def chat_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checksums of each formatted conversation for validation against its source."""
    return compute_round_trip_checksums(read_dataset(spark, data_dir, CONVERSATIONS))


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    budget: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document occurrence in the standard mixture, with ``budget`` measured in words.

    Each row also reports word counts for its language and source: the weighted target (``leaf_target``), the
    allocation after redistributing shortfalls (``leaf_budget``), and the amount sampled (``leaf_achieved``).
    """
    levels = standard_levels()
    n_words = count_words("text")
    metrics = ("target", "budget", "achieved")
    mixture = Mixture(
        read_dataset(spark, data_dir, SOURCED_DOCUMENTS),
        levels,
        n_words,
        budget,
        max_epochs,
        seed,
    )
    return mixture.rows(reported=metrics).select(
        *(
            "doc_id",
            levels[0].name().alias("domain"),
            "lang",
            "source",
            "epoch",
            n_words.alias("n_tokens"),
        ),
        *[f"leaf_{name}" for name in metrics],
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Predict the probability that each document is of good quality, using only its text."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    doc_statistics = checkpoint(
        docs.select("doc_id", text_statistics().alias("statistics"))
    )
    statistics = col("statistics")
    score = fit_quality_model(doc_statistics, statistics, data_dir).score(statistics)
    scored_docs = doc_statistics.select(
        "doc_id",
        is_held_out("doc_id", QUALITY_FOLDS).alias("held_out"),
        score.alias("score"),
    )
    return scored_docs.withColumn("predicted", (col("score") >= min_score).cast("int"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    grouped_docs = group_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return grouped_docs.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a uniform shuffle.

    Shards are balanced by row count, as recorded in ``law``. With this strategy, adding a shard requires a
    full reshuffle, so ``grown_shard`` is null.
    """
    text_bytes = null_to_empty("text").cast("binary")
    return shuffle_into_shards(
        read_dataset(spark, data_dir, DOCUMENTS), n_shards, seed
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    return encode_texts(
        docs, load_standard_vocabulary(tokenizer_dir), packed=True, read_back=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document. ``base_failed`` flags those that are too short or repetitive."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    evaluated_docs = apply_quality_rules(
        read_dataset(spark, data_dir, DOCUMENTS), report=metrics
    )
    return evaluated_docs.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by sampling its words, so that matching samples estimate word-count similarity."""
    signatures = compute_signatures(
        read_dataset(spark, data_dir, DOCUMENTS), word_counts()
    )
    return signatures.select(
        "doc_id", signature_to_hex(col("signature")).alias("fingerprint")
    )


def compute_edit_similarity(versions: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the original and edited fingerprints, and the original's similarity to the edited and other texts.

    ``versions`` must match the input schema of ``compute_version_signatures``.
    """
    hashed_versions = versions.withColumn(
        "edited_sha256", sha2(null_to_empty("edited"), 256)
    )
    original_signature = col("signature")
    edited_signature = col("edited_signature")
    return compute_version_signatures(hashed_versions, [*keep, "edited_sha256"]).select(
        *keep,
        "edited_sha256",
        signature_to_hex(original_signature).alias("fingerprint"),
        signature_to_hex(edited_signature).alias("edited_fingerprint"),
        estimate_similarity(original_signature, edited_signature).alias("near_edited"),
        estimate_similarity(original_signature, col("other_signature")).alias(
            "near_other"
        ),
    )


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and ``ends_sha256``, a checksum of the ids of conversations ending at that node."""
    ending_checksums = digest_sorted_ids(trie.endings, "node", "conv_id", "ends_sha256")
    return trie.nodes.join(ending_checksums, "node", "left").select(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        coalesce("ends_sha256", lit(EMPTY_SHA256)).alias("ends_sha256"),
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the bytes saved in its subtree by processing shared turns once."""
    return summarize_trie(
        build_prefix_trie(read_dataset(spark, data_dir, CONVERSATIONS))
    )


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    a: str = VOCABULARY_FILE,
    b: str = SENTENCEPIECE_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compare two tokenizers per document by shared token boundaries and the frequency of aligned token id pairs."""
    tokenizers = [
        load_tokenizer(resolve_tokenizer_path(name, tokenizer_dir)) for name in (a, b)
    ]
    aligned_docs = TokenAlignment(
        read_dataset(spark, data_dir, DOCUMENTS), *tokenizers
    ).documents(["groups"])
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned_docs.select("doc_id", *TOTAL_COLUMNS, digest.alias("groups_sha256"))


def resembling_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the minimum id in its connected component of MinHash near duplicates.

    Only the document with that id is marked as kept.
    """
    return group_similar_texts(
        read_dataset(spark, data_dir, DOCUMENTS),
        MinHashSimilarity(shingle_words, threshold),
    )
