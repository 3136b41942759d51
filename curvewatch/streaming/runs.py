"""Stateful tracking of runs of days that meet a condition, tolerant of late, duplicate and out-of-order rows.

Instead of the full series, each entity's state holds *stretches*: maximal intervals of consecutive days that all
meet or all fail the condition. This is the minimum needed to merge two runs when a late row fills the gap between
them, and to split a run into the correct lengths when a late row in one of its gaps fails the condition.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    inline,
    isnotnull,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from curvewatch.streaming.live import StreamingResult, upsert_stream

_STATE_SCHEMA = "firsts array<int>, lasts array<int>, met array<boolean>"
_RUNS_SCHEMA = (
    "entity string, run_start array<int>, run_end array<int>, length array<int>"
)


class Stretches(NamedTuple):
    """Parallel arrays of each stretch's first and last epoch day, and whether it meets the condition."""

    firsts: np.ndarray
    lasts: np.ndarray
    met: np.ndarray

    def united(self, other: "Stretches") -> "Stretches":
        """Merge with ``other``. Stretches may overlap or be unsorted; a day with conflicting values fails the condition."""
        firsts, lasts, met = (
            np.concatenate(pair).astype(np.int64) for pair in zip(self, other)
        )
        lengths = lasts - firsts + 1
        days = np.arange(lengths.sum()) + np.repeat(
            firsts - np.cumsum(lengths) + lengths, lengths
        )
        return _collapse_to_stretches(
            np.zeros_like(days), days, np.repeat(met == 1, lengths)
        )[1]

    def runs(self, min_length: int, break_on_gap: bool) -> list[tuple[int, int, int]]:
        """Return the first day, last day and day count of each run. The stretches must be sorted."""
        runs, open_run_end = [], None
        for first, last, met in zip(*(column.tolist() for column in self)):
            if (
                met
                and open_run_end is not None
                and (first == open_run_end + 1 or not break_on_gap)
            ):
                runs[-1] = runs[-1][0], last, runs[-1][2] + last - first + 1
            elif met:
                runs.append((first, last, last - first + 1))
            open_run_end = last if met else None
        return [run for run in runs if run[2] >= min_length]


def maintain_streak_runs(
    df: DataFrame,
    path: str,
    entity_col: str,
    condition: Column,
    min_length: int = 1,
    break_on_gap: bool = False,
    date_col: str = "date",
) -> StreamingResult:
    """Incrementally compute ``streak_runs`` over a stream, grouped by the string column ``entity_col``.

    Duplicates count once, rows with a null date are skipped, and a null condition is treated as false. Rows are
    collapsed into stretches before the shuffle, and each batch upserts only the entities whose runs changed.
    """
    days = df.select(
        col(entity_col).cast("string"), unix_date(date_col), condition.eqNullSafe(True)
    )
    stretches = days.toDF("entity", "day", "met").where(isnotnull("day"))
    stretches = stretches.mapInArrow(
        _collapse_batches, "entity string, firsts int, lasts int, met boolean"
    )
    changes = stretches.groupBy("entity").applyInPandasWithState(
        partial(_update_run_state, min_length, break_on_gap),
        _RUNS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def explode_runs(stored_df: DataFrame) -> DataFrame:
        runs = stored_df.select(
            col("entity").alias(entity_col),
            inline(arrays_zip("run_start", "run_end", "length")),
        )
        return runs.withColumns(
            {name: date_from_unix_date(name) for name in ("run_start", "run_end")}
        )

    return upsert_stream(changes, path, ["entity"], present=explode_runs)


def _collapse_to_stretches(
    entity_ids: np.ndarray, days: np.ndarray, met: np.ndarray
) -> tuple[np.ndarray, Stretches]:
    """Collapse each entity's days into sorted stretches, returning them with the entity ID of each stretch."""
    sort_order = np.lexsort((met, days, entity_ids))
    packed_keys = (entity_ids.astype(np.int64) << 33) + days
    unique_idx = sort_order[
        np.diff(packed_keys[sort_order], prepend=packed_keys.min() - 1) > 0
    ]
    entity_ids = entity_ids[unique_idx]
    packed_keys = packed_keys[unique_idx]
    days = days[unique_idx]
    met = met[unique_idx]
    boundaries = np.flatnonzero((np.diff(packed_keys) > 1) | np.diff(met))
    starts = np.append(0, boundaries + 1)
    ends = np.append(boundaries, len(days) - 1)
    return entity_ids[starts], Stretches(days[starts], days[ends], met[starts])


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entities = batch["entity"].dictionary_encode(null_encoding="encode")
        met = batch["met"].to_numpy(zero_copy_only=False)
        entity_ids, stretches = _collapse_to_stretches(
            entities.indices.to_numpy(), batch["day"].to_numpy(), met
        )
        yield pa.record_batch(
            {"entity": entities.dictionary.take(entity_ids)} | stretches._asdict()
        )


def _update_run_state(
    min_length: int,
    break_on_gap: bool,
    key: tuple[str],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    stretches = Stretches(*map(np.array, state.getOption or ([], [], [])))
    previous_runs = stretches.runs(min_length, break_on_gap)
    for pdf in arrivals:
        stretches = stretches.united(
            Stretches(*[pdf[name].to_numpy() for name in Stretches._fields])
        )
    state.update(tuple(column.tolist() for column in stretches))
    if (runs := stretches.runs(min_length, break_on_gap)) != previous_runs:
        columns = [[run[field] for run in runs] for field in range(3)]
        yield pd.DataFrame(
            [[*key, *columns]], columns=["entity", "run_start", "run_end", "length"]
        )
