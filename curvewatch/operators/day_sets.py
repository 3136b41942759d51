"""Operators on each entity's set of distinct dates.

Dates are packed into bitmasks before the shuffle. This deduplicates them at no extra cost and shuffles
one row per entity and block of days instead of one per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    shiftleft,
    unix_date,
    when,
)

from curvewatch.operators.intervals import END, START, merge_intervals_within_gap
from curvewatch.operators.series import date_ordered_window

_BLOCK_BITS = 5
_BLOCK_DAYS = 1 << _BLOCK_BITS


def _build_day_masks(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    aggregates: Sequence[Column] = (),
    block_bits: int = _BLOCK_BITS,
) -> DataFrame:
    """Return one row per key and block of days, with ``_first_day`` (epoch day), a day ``_mask`` and aggregates.

    The aggregates can reference ``_bit``, the row's day offset within its block.
    """
    epoch_day = unix_date(col(date_col))
    offset_mask = (1 << block_bits) - 1
    with_offset = df.filter(col(date_col).isNotNull()).withColumn(
        "_bit", epoch_day.bitwiseAND(offset_mask)
    )
    mask = expr("bit_or(shiftleft(1L, _bit))").alias("_mask")
    return with_offset.groupBy(
        *keys, epoch_day.bitwiseAND(~offset_mask).alias("_first_day")
    ).agg(mask, *aggregates)


def deduplicate_daily_values(
    df: DataFrame, keys: Sequence[str], value_col: str, date_col: str = "date"
) -> DataFrame:
    """Deduplicate by key and date, assuming duplicates have the same numeric ``value_col``.

    Values for 16 days are packed into one array, so the keys are shuffled once per block.
    """
    block_bits = 4
    slots = ", ".join(
        f"max(if(_bit = {bit}, `{value_col}`, NULL))" for bit in range(1 << block_bits)
    )
    blocks = _build_day_masks(
        df, keys, date_col, [expr(f"array({slots})").alias("_slots")], block_bits
    )
    days = blocks.select("*", posexplode("_slots").alias("_bit", value_col)).filter(
        getbit("_mask", "_bit") == 1
    )
    return days.select(
        *keys,
        date_from_unix_date(col("_first_day") + col("_bit")).alias(date_col),
        value_col,
    )


def collapse_days(
    df: DataFrame, keys: Sequence[str] = (), date_col: str = "date"
) -> DataFrame:
    """Collapse each key's consecutive dates into ``date_start`` to ``date_end`` periods, ignoring duplicates."""
    mask = col("_mask")
    run_start_mask = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    run_starts = (
        _build_day_masks(df, keys, date_col)
        .withColumn("_bit", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .filter(getbit(run_start_mask, "_bit") == 1)
    )
    # Adding 1 flips the trailing ones and the next zero bit, so the XOR has run length + 1 bits set.
    shifted_mask = call_function("shiftright", mask, col("_bit"))
    run_length = bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    start = col("_first_day") + col("_bit")
    block_runs = run_starts.select(
        *keys,
        date_from_unix_date(start).alias(START),
        date_from_unix_date(start + run_length - 1).alias(END),
    )
    return merge_intervals_within_gap(block_runs, keys)


def compute_date_coverage(
    df: DataFrame, entity_cols: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Return each entity's ``first_date``, ``last_date``, inclusive ``span_days`` and distinct ``observed_days``."""
    first_date = F.min("_first")
    last_date = F.max("_last")
    return (
        _build_day_masks(
            df,
            entity_cols,
            date_col,
            [F.min(date_col).alias("_first"), F.max(date_col).alias("_last")],
        )
        .groupBy(*entity_cols)
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (datediff(last_date, first_date) + 1).alias("span_days"),
            F.sum(bit_count("_mask")).alias("observed_days"),
        )
    )


def date_bounds(
    df: DataFrame, start_col: str = "date", end_col: str = "date"
) -> tuple[Column, Column]:
    """Return the earliest and latest date as scalar subqueries, which Spark evaluates in one scan."""
    return df.agg(F.min(start_col)).scalar(), df.agg(F.max(end_col)).scalar()


def build_date_spine(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return one row per calendar day from the earliest to the latest date in ``df``."""
    return df.agg(sequence(F.min(date_col), F.max(date_col)).alias("_days")).select(
        explode("_days").alias(date_col)
    )


def fill_calendar(
    df: DataFrame,
    entity_cols: Sequence[str],
    start: Column,
    end: Column,
    date_col: str = "date",
) -> DataFrame:
    """Fill in each entity's missing days from ``start`` to ``end``, a range that must cover all its dates.

    Each row is forward-filled until the entity's next row, and the first row is also backfilled.
    ``source_date`` holds the date of the source row. This avoids a join with a date spine.
    """
    window = date_ordered_window(entity_cols, date_col)
    with_lag_lead = df.withColumns(
        {"_previous": lag(date_col).over(window), "_next": lead(date_col).over(window)}
    )
    fill_start = when(col("_previous").isNull(), start).otherwise(col(date_col))
    fill_end = coalesce(date_sub("_next", 1), end)
    spans = with_lag_lead.select(
        *df.columns, sequence(unix_date(fill_start), unix_date(fill_end)).alias("_days")
    )
    filled = spans.withColumnRenamed(date_col, "source_date").withColumn(
        "_day", explode("_days")
    )
    return filled.withColumn(date_col, date_from_unix_date("_day")).drop(
        "_days", "_day"
    )
