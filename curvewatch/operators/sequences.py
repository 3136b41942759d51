"""Mine frequent sequential patterns and their durations from each entity's first occurrences of items.

Sequences grow by one item per pass, as in PrefixSpan. Each entity's history is a single row. A pass matches it
against the frequent sequences found so far in a chain of map-side joins, so only counts are shuffled.
MLlib's PrefixSpan would also enumerate every set of simultaneous items, and does not report durations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    octet_length,
    struct,
    unix_date,
)

from curvewatch.operators.membership import MAX_BROADCAST_BYTES
from curvewatch.sources.workspace import checkpoint

# Approximate broadcast size of a row with a few numeric columns.
_ROW_BYTES = 64
_SUCCESSOR_COLUMNS = ("history", "sequence", "first_day", "last_day")


def frequent_sequences(
    first_seen_df: DataFrame,
    entity_col: str,
    item_col: str,
    min_support: int,
    date_col: str = "date",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find strictly date-ordered sequences of two or more ``items`` shared by at least ``min_support`` entities.

    ``first_seen_df`` must have one row per entity and item, with no nulls. Each sequence has a support count
    (``n_entities``), a ``confidence`` (its support divided by that of its prefix without the last item) and the
    ``mean_days`` from first to last item. Length is unbounded, so a low ``min_support`` can produce a huge result.
    """
    item_counts_df = (
        first_seen_df.groupBy(item_col)
        .agg(count("*").alias("n_entities"))
        .filter(col("n_entities") >= min_support)
    )
    items_df = checkpoint(
        item_counts_df.withColumn("code", monotonically_increasing_id())
    )
    item_bytes = (
        items_df.agg(
            F.sum(octet_length(col(item_col).cast("string")) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    encoded_df = first_seen_df.join(
        broadcast(items_df) if item_bytes <= max_broadcast_bytes else items_df, item_col
    )
    # Histories are small but expensive to process, so Spark must not coalesce the partitions by size.
    n_partitions = int(
        first_seen_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    events = collect_list(struct("code", unix_date(date_col).alias("day"))).alias(
        "history"
    )
    histories_df = checkpoint(
        encoded_df.repartition(n_partitions, entity_col)
        .groupBy(entity_col)
        .agg(events)
        .drop(entity_col)
    )
    prefix_matches_df = (
        histories_df.select("history", inline("history"))
        .select("*", "day")
        .toDF(*_SUCCESSOR_COLUMNS)
    )

    sequences_df = items_df.select(
        col("code").alias("sequence"), array(item_col).alias("items"), "n_entities"
    )
    result_dfs = []
    while True:
        candidates_df = prefix_matches_df.select("*", inline("history")).filter(
            col("day") > col("last_day")
        )
        extensions_df = candidates_df.groupBy("sequence", "code").agg(
            count("*").alias("n_longer"),
            avg(col("day") - col("first_day")).alias("mean_days"),
        )
        extensions_df = extensions_df.filter(col("n_longer") >= min_support).withColumn(
            "longer", monotonically_increasing_id()
        )
        extensions_df = checkpoint(extensions_df)
        sequences_df = checkpoint(
            _decode_sequences(
                extensions_df,
                sequences_df,
                items_df.select("code", col(item_col).alias("item")),
            )
        )
        result_dfs.append(sequences_df.drop("sequence"))
        if not (n_extensions := extensions_df.count()):
            return reduce(DataFrame.union, result_dfs)
        transitions_df = extensions_df.select("sequence", "code", "longer")
        can_broadcast = n_extensions * _ROW_BYTES <= max_broadcast_bytes
        frequent_df = candidates_df.join(
            broadcast(transitions_df) if can_broadcast else transitions_df,
            ["sequence", "code"],
        )
        prefix_matches_df = frequent_df.select(
            "history", "longer", "first_day", "day"
        ).toDF(*_SUCCESSOR_COLUMNS)
        if not can_broadcast:
            prefix_matches_df = checkpoint(prefix_matches_df)


def _decode_sequences(
    extensions_df: DataFrame, prefixes_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    return (
        extensions_df.join(
            prefixes_df.select("sequence", "items", "n_entities"), "sequence"
        )
        .join(items_df, "code")
        .select(
            col("longer").alias("sequence"),
            array_append("items", col("item")).alias("items"),
            col("n_longer").alias("n_entities"),
            (col("n_longer") / col("n_entities")).alias("confidence"),
            "mean_days",
        )
    )
