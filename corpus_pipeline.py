"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the input directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from curvewatch.llm.bpe import encode_texts
from curvewatch.llm.columns import count_words, null_to_empty, unique_column_name
from curvewatch.llm.mixing import Mixture
from curvewatch.llm.quality_classifier import text_statistics
from curvewatch.llm.quality_rules import filter_by_quality_rules
from curvewatch.llm.queries import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    standard_levels,
    load_standard_vocabulary,
)
from curvewatch.llm.simhash import drop_near_duplicates
from curvewatch.llm.tables import DOCUMENTS, LABELS, SOURCED_DOCUMENTS
from curvewatch.session import build_session
from curvewatch.sources.readers import dataset_fingerprint, read_dataset
from curvewatch.sources.stored import TransactionalTable
from curvewatch.sources.workspace import resolve_output_path, resolve_output_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with empty or null text."""
    return filter_by_quality_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the quality threshold. Keep all if none is labeled low quality.

    The classifier is trained on the raw documents, since the rules have already removed most negative examples.
    Null text is scored as empty text (all features are 0), and duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(
        read_dataset(spark, sf_dir, DOCUMENTS), text_statistics(), sf_dir
    )
    return docs.filter(model.score(text_statistics()) >= MIN_QUALITY_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the standard mixture. Documents from scarce sources appear twice; those with no words are dropped.

    A null language or source forms its own group, and duplicate rows count separately. Logs a warning if there
    is too little data to meet the target weights; ``build_mixture_report`` shows the shortfall.
    """
    epoch_col = unique_column_name(docs, "epoch")
    return _build_standard_mixture(docs).rows(epoch_col).drop(epoch_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode to the original text. Null text has no tokens."""
    encoded_df = encode_texts(docs, load_standard_vocabulary(), read_back=True)
    round_trip_ok = col("decoded") == null_to_empty("text")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip_ok.alias("reads_back"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all pipeline stages and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` (by default a new subdirectory of the shared directory) for
    the next stage to read. A rerun with the same directory resumes after the last completed stage, or restarts
    if the documents or labels have changed. Use a new directory after changing a stage's code or the
    vocabulary. Existing output is never deleted.
    """
    output_root = resolve_output_root(spark, output_dir)
    input_version = " ".join(
        dataset_fingerprint(spark, sf_dir, dataset) for dataset in (DOCUMENTS, LABELS)
    )
    docs = read_dataset(spark, sf_dir, SOURCED_DOCUMENTS)
    for name, stage in STAGES:
        table = get_stage_table(spark, output_root, name)
        if table.manifest().origin != input_version:
            table.replace(stage(spark, docs, sf_dir), origin=input_version)
        docs, [input_version] = table.read(), table.manifest().folders
    return docs


def get_stage_table(
    spark: SparkSession, output_dir: str, name: str
) -> TransactionalTable:
    """Return the table where ``run`` stores the named stage's output."""
    return TransactionalTable(
        spark, resolve_output_path(spark, output_dir, f"corpus/{name}")
    )


def count_rows_per_stage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the output rows of each stage of a completed run, by language and source."""
    stage_names = [name for name, _ in STAGES]
    stage_dfs = [
        get_stage_table(spark, output_dir, name)
        .read()
        .select("lang", "source", lit(name))
        for name in stage_names
    ]
    combined_df = reduce(DataFrame.union, stage_dfs).toDF("lang", "source", "stage")
    return (
        combined_df.groupBy("lang", "source")
        .pivot("stage", stage_names)
        .count()
        .fillna(0)
    )


def build_mixture_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report target and achieved word counts for a completed run, by domain, language and source."""
    return _build_standard_mixture(
        get_stage_table(spark, output_dir, "simhash_near_dedup").read()
    ).report()


def _build_standard_mixture(docs: DataFrame) -> Mixture:
    return Mixture(docs, standard_levels(), count_words("text"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result of each stage; a stopped run resumes",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    options = parser.parse_args()
    session = build_session(options.local)
    tokens = run(session, options.input, options.output)
    count_rows_per_stage(session, options.output).orderBy(desc(STAGES[0][0])).show()
    build_mixture_report(session, options.output).orderBy(
        col("achieved") - col("target")
    ).show(truncate=False)
    tokens.groupBy("lang").agg(
        count("*").alias("n_rows"), F.sum("n_tokens").alias("n_tokens")
    ).show()
