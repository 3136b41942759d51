"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Two signatures match at a position with probability sum(min(a, b)) / sum(max(a, b)) over the weights a and
b of all terms: their generalised Jaccard similarity. Terms are sampled map-side, in the task that reads the
document, so only signatures are shuffled and frequent terms cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curvewatch.llm.columns import WORD_PATTERN, bind_once, null_to_empty
from curvewatch.sources.workspace import checkpoint

N_SAMPLES = 32


def word_counts(text_col: str = "text") -> Column:
    """Return a text's distinct lowercased words as structs of a hashed ``term`` and its count as ``weight``."""

    def run_length_encode(terms: Column) -> Column:
        ends = transform(
            terms,
            lambda term, index: when(term == get(terms, index + 1), 0).otherwise(
                index + 1
            ),
        )
        return bind_once(
            array_remove(ends, 0), lambda run_ends: count_terms(terms, run_ends)
        )

    def count_terms(terms: Column, run_ends: Column) -> Column:
        def build_term_count(end: Column, index: Column) -> Column:
            start = coalesce(get(run_ends, index - 1), lit(0))
            return struct(terms[end - 1].alias("term"), (end - start).alias("weight"))

        return transform(run_ends, build_term_count)

    words = regexp_extract_all(lower(null_to_empty(text_col)), lit(WORD_PATTERN), 0)
    return bind_once(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def compute_signatures(
    docs: DataFrame,
    terms: Column,
    keep: Sequence[str] = ("doc_id",),
    n_samples: int = N_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keep`` columns and a ``signature`` of ``n_samples`` integers for every row.

    ``terms`` is an array of structs of a distinct ``term`` and its ``weight``, such as ``word_counts`` returns.
    Weights may be fractional; terms with a null or non-positive weight are ignored. A signature depends only
    on the terms, so all rows without terms, such as empty and null texts, share the same signature.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be positive")
    payload = struct(*[name for name in keep if name.lower() != "signature"])
    # Duplicate rows are aggregated together, but only within a partition, so no single task has to re-expand them all.
    content_hash = xxhash64("terms", spark_partition_id())
    doc_terms = docs.select(payload.alias("row"), terms.alias("terms")).withColumn(
        "content", content_hash
    )
    exploded = doc_terms.select(
        "row", "content", posexplode_outer("terms").alias("index", "entry")
    )
    weight = col("entry.weight").cast("double")
    weighted_terms = exploded.select(
        "row",
        "content",
        "index",
        xxhash64(lit(seed), "entry.term").alias("term"),
        weight.alias("weight"),
    )
    minhashes = [
        F.min(_weighted_minhash_value(col("term"), col("weight"), sample))
        for sample in range(n_samples)
    ]
    signatures = weighted_terms.groupBy("row", "content").agg(
        array(*map(F.hash, minhashes)).alias("signature"),
        count_if(coalesce("index", lit(0)) == 0).cast("int").alias("n_copies"),
    )
    return signatures.select(
        "row.*", explode(array_repeat("signature", "n_copies")).alias("signature")
    )


def compute_version_signatures(
    versions: DataFrame,
    keep: Sequence[str],
    key: str = "key",
    text: str = "text",
    edited: str = "edited",
    other_key: str = "other_key",
) -> DataFrame:
    """Compute the signatures needed to check whether an edited text is closer to its original than another text is.

    Each input row has a ``text`` identified by ``key``, an ``edited`` version, and the ``other_key`` of a text to
    compare with. It produces one output row with the ``keep`` columns, ``signature``, ``edited_signature`` and
    ``other_signature``. Null text is treated as empty. Null or unmatched keys get a null signature.
    """
    output_cols = ("signature", "edited_signature", "other_signature")
    payload = struct(*[name for name in keep if name.lower() not in output_cols]).alias(
        "kept"
    )
    df = versions.select(
        key,
        null_to_empty(text),
        null_to_empty(edited),
        struct(payload, col(other_key).alias("other")),
    )
    exploded = df.toDF("own", "text", "edited", "edit").select(
        "own", "edit", posexplode(array("text", "edited"))
    )
    texts = exploded.select(
        "own",
        when(col("pos") == 1, col("edit")).alias("edit"),
        col("col").alias("text"),
    )

    signatures = checkpoint(
        compute_signatures(texts, word_counts(), keep=["own", "edit"])
    )
    originals = signatures.filter(isnull("edit")).drop("edit").dropDuplicates(["own"])
    edits = signatures.filter(isnotnull("edit")).select(
        "own", "edit.*", col("signature").alias("edited_signature")
    )
    joined = edits.join(originals, "own", "left").join(
        originals.toDF("other", "other_signature"), "other", "left"
    )
    return joined.select("kept.*", *output_cols)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signature positions, an unbiased estimate of generalised Jaccard similarity."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight hexadecimal digits per sample."""
    return array_join(
        transform(signature, lambda sample: format_string("%08x", sample)), ""
    )


def _weighted_minhash_value(term: Column, weight: Column, sample: int) -> Column:
    """Compute a term's hash value for one sample. The minimum over all terms identifies the sampled (term, step).

    The method draws r and c from Gamma(2, 1) and b uniformly, takes step = floor(ln(weight) / r + b), and
    compares c / exp(r * (step - b + 1)). With r = -ln(u * v) and b = -ln(u) / r for uniform u and v, this equals
    c * v * (u * v) ** step. Most terms in a text have step 0, which can be detected without a logarithm.
    """
    u, v = _uniform_pair(term, 2 * sample)
    x, y = _uniform_pair(term, 2 * sample + 1)
    r, c = -log(u * v), -log(x * y)
    step = floor(log(weight / u) / r)
    scale = when((weight >= 1) & (weight * v < 1), 1.0).otherwise(exp(-r * step))
    return c * v * scale


def _uniform_pair(term: Column, seed: int) -> tuple[Column, Column]:
    """Return two uniform values in the open interval (0, 1), determined only by the term and the seed."""
    bits = xxhash64(lit(seed), term)
    return (shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(0xFFFFFFFF) + 0.5
    ) * 2.0**-32
