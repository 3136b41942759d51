"""Join rows to a rules table without a shared join key: a rule matches by regex pattern or by date range.

Spark would evaluate every rule against every row. Instead, each predicate becomes an equi-join on an index,
probed once per distinct text or date, and only the matches are joined back to the rows.
"""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    call_function,
    col,
    collect_set,
    count,
    datediff,
    explode,
    format_string,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_like,
    size,
    spark_partition_id,
    struct,
    translate,
    unix_date,
)
from pyspark.sql.pandas.types import from_arrow_type

from curvewatch.functions.patterns import extract_required_literals
from curvewatch.operators.skew import find_hot_keys, salted_join
from curvewatch.sources.workspace import checkpoint

# Maximum length of the character n-grams used to index literals.
GRAM_LENGTH = 6
# A text, date or n-gram with more rows than this is salted across tasks. This does not affect results.
ROWS_PER_TASK = 100_000

_LITERALS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("branch", "n_clues", "clue"), pa.int32())
        | {"literal": pa.string()}
    )
)


def join_rules(
    df: DataFrame,
    rules_df: DataFrame,
    text_col: str,
    date_col: str,
    pattern_col: str = "pattern",
    start_col: str = "start",
    end_col: str = "end",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join on ``text RLIKE pattern OR date BETWEEN start AND end``, adding ``by_name`` and ``by_date`` flags.

    A pair that satisfies both predicates is returned once. A null fails only its own predicate, and duplicate
    rows and rules are preserved. The two DataFrames must not share a column name.
    """
    if shared_cols := {name.lower() for name in df.columns} & {
        name.lower() for name in rules_df.columns
    }:
        raise ValueError(
            f"Rows and rules both have the column(s) {', '.join(sorted(shared_cols))}"
        )
    rules_df = checkpoint(rules_df)
    in_period = col(date_col).between(col(start_col), col(end_col)).eqNullSafe(True)
    matches_pattern = regexp_like(col(text_col), col(pattern_col)).eqNullSafe(True)
    text_rules_df = _join(
        rules_df,
        matching_patterns(df, rules_df, text_col, pattern_col, rows_per_task),
        pattern_col,
        rows_per_task,
    )
    date_rules_df = join_periods_to_dates(
        df, rules_df, date_col, start_col, end_col, rows_per_task
    )
    text_matches_df = _join(df, text_rules_df, text_col, rows_per_task).withColumns(
        {"by_name": lit(True), "by_date": in_period}
    )
    date_only_df = _join(df, date_rules_df, date_col, rows_per_task).where(
        ~matches_pattern
    )
    matches_df = text_matches_df.unionByName(
        date_only_df.withColumns({"by_name": lit(False), "by_date": lit(True)})
    )
    return matches_df.select(*df.columns, *rules_df.columns, "by_name", "by_date")


def matching_patterns(
    df: DataFrame,
    rules_df: DataFrame,
    text_col: str,
    pattern_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the distinct (text, pattern) pairs where the regex matches anywhere in the text."""
    candidates_df = pattern_candidates(
        df.select(text_col), rules_df.select(pattern_col), rows_per_task
    )
    return candidates_df.where(regexp_like(col("text"), col("pattern"))).toDF(
        text_col, pattern_col
    )


def pattern_candidates(
    texts_df: DataFrame, patterns_df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Generate distinct candidate (``text``, ``pattern``) pairs from two single-column DataFrames.

    Each literal is indexed by its rarest n-gram, and each text probes the index with all of its n-grams. For each
    regex branch, only the most selective literal set from ``extract_required_literals`` is indexed. A pattern with
    no required literals, such as ``[0-9]+``, is indexed by the empty n-gram, which every text contains.
    """
    texts_df = checkpoint(
        texts_df.toDF("text")
        .dropna()
        .distinct()
        .withColumn("text_id", monotonically_increasing_id())
    )
    literals_df = (
        patterns_df.toDF("pattern")
        .dropna()
        .distinct()
        .select("pattern", inline(_extract_literals("pattern")))
    )
    literals_df = checkpoint(
        literals_df.withColumn("size", least(length("literal"), lit(GRAM_LENGTH)))
    )
    ngram_sizes = lit(literals_df.agg(collect_set("size")).first()[0]).cast(
        "array<int>"
    )
    postings_df = _explode_ngrams(
        texts_df.withColumn("size", explode(ngram_sizes)), "text"
    ).select("gram", "text_id")

    doc_freq_df = postings_df.groupBy("gram").agg(count("*").alias("n_texts"))
    literal_ngrams_df = _join(
        _explode_ngrams(literals_df, "literal"), doc_freq_df, "gram", rows_per_task
    )
    branch_cols = ["pattern", "branch", "n_clues"]
    rarest_df = _pick_most_selective(
        literal_ngrams_df, [*branch_cols, "clue", "literal", "n_grams"], "gram"
    )
    literal_sets_df = rarest_df.groupBy(*branch_cols, "clue").agg(
        F.sum("n_texts").alias("n_texts"), collect_set("gram").alias("grams")
    )
    index_df = _pick_most_selective(literal_sets_df, branch_cols, "grams").select(
        "pattern", explode("grams").alias("gram")
    )
    candidates_df = (
        _join(postings_df, index_df, "gram", rows_per_task)
        .select("text_id", "pattern")
        .distinct()
    )
    return candidates_df.join(texts_df, "text_id").select("text", "pattern")


def join_periods_to_dates(
    df: DataFrame,
    periods_df: DataFrame,
    date_col: str,
    start_col: str,
    end_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Range join each row of ``periods_df`` to the distinct dates of ``df`` within its inclusive bounds.

    Dates are binned at widths of 1, 2, 4, ... days. Each period is indexed at the width that fits its length, so
    it overlaps at most two bins however long it is. Each date probes its bin at every width in use.
    """
    level = col("_level")
    is_valid_period = col(start_col) <= col(end_col)
    with_level_df = periods_df.where(is_valid_period).withColumn(
        "_level", length(F.bin(datediff(end_col, start_col)))
    )
    levels = lit(with_level_df.agg(collect_set(level)).first()[0]).cast("array<int>")

    def get_bin(col_name: str) -> Column:
        return array(level, call_function("shiftright", unix_date(col_name), level))

    binned_df = with_level_df.withColumn(
        "_cell", explode(array_distinct(array(get_bin(start_col), get_bin(end_col))))
    ).drop("_level")
    dates_df = (
        df.select(date_col).dropna().distinct().withColumn("_level", explode(levels))
    )
    candidates_df = _join(
        binned_df,
        dates_df.select(date_col, get_bin(date_col).alias("_cell")),
        "_cell",
        rows_per_task,
    )
    return candidates_df.where(
        col(date_col).between(col(start_col), col(end_col))
    ).drop("_cell")


def _join(
    skewed_df: DataFrame, other_df: DataFrame, join_key: str, rows_per_task: int
) -> DataFrame:
    """Run a salted join, including the partition ID in the row hash so duplicate rows are distributed too."""
    hot_keys_df = find_hot_keys(skewed_df, [join_key], rows_per_task)
    return salted_join(
        skewed_df.withColumn("_partition", spark_partition_id()),
        other_df,
        [join_key],
        hot_keys_df,
    ).drop("_partition")


def _pick_most_selective(
    df: DataFrame, group_cols: list[str], candidate_col: str
) -> DataFrame:
    """Pick the candidate matching the fewest texts, for each group whose row count equals its last grouping column."""
    best_df = df.groupBy(group_cols).agg(
        F.min(struct("n_texts", candidate_col)).alias("best"),
        count("*").alias("n_found"),
    )
    return best_df.where(col("n_found") == col(group_cols[-1])).select(
        *group_cols, "best.*"
    )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct ASCII-lowercased n-gram of length ``size``, with the distinct n-gram count."""
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    # Matching code points with a regex is linear in text length, whereas ``substring`` would rescan for every n-gram.
    ngram_regex = format_string(r"(?s)(?=(.{%d}))(?:.|\z)", "size")
    ngrams_df = df.withColumn(
        "grams", array_distinct(regexp_extract_all(lowercased, ngram_regex, 1))
    )
    return (
        ngrams_df.withColumn("n_grams", size("grams"))
        .withColumn("gram", explode("grams"))
        .drop("grams")
    )


def _extract_literals(pattern_col: str) -> Column:
    def flatten_literals(pattern: str) -> list[tuple]:
        return [
            (branch_index, len(literal_sets), set_index, literal)
            for branch_index, literal_sets in enumerate(
                extract_required_literals(pattern)
            )
            for set_index, literal_set in enumerate(literal_sets)
            for literal in literal_set
        ]

    @arrow_udf(from_arrow_type(_LITERALS_TYPE))
    def extract_literals_udf(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [flatten_literals(pattern) for pattern in patterns.to_pylist()],
            _LITERALS_TYPE,
        )

    return extract_literals_udf.asNondeterministic()(pattern_col)
