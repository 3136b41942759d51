"""Semi and anti joins that shuffle only the rows that may have a match.

The size of the key set determines the strategy. If it can be broadcast, no rows are shuffled. Otherwise a
Bloom filter is broadcast, at two bytes per key regardless of key length, and only the rows that pass it are
joined. Key sets too large even for that fall back to a sort-merge join. All three return the same rows.
"""

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from curvewatch.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
# The false positive rate is 0.4% at 16 bits per key and 40% at 2 bits. With fewer bits, the filter is not
# worth the cost of broadcasting it.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2

_MAX_PROBES = 6
_WORDS_PER_PAGE = 16
_ROW_OVERHEAD_BYTES = 48


class BloomFilter:
    """A Bloom filter over 64-bit hashes, which can give false positives but no false negatives.

    All bits for a member are in one word, so a lookup is a single comparison in generated code. Words are
    stored in pages, which tasks build locally and an aggregation merges, so no hashes are shuffled.
    """

    def __init__(
        self, members: DataFrame, digest: Column, n_members: int, n_bytes: int
    ):
        self._n_pages = max(1, n_bytes // (8 * _WORDS_PER_PAGE))
        self._n_probes = min(
            max(1, round(math.log(2) * 8 * n_bytes / max(n_members, 1))), _MAX_PROBES
        )
        addresses = members.select(*self._address(digest)).toDF("page", "word", "mask")
        masks = [
            when(col("word") == index, col("mask")).otherwise(0)
            for index in range(_WORDS_PER_PAGE)
        ]
        self._pages = checkpoint(
            addresses.groupBy("page").agg(array(*map(bit_or, masks)).alias("words"))
        )

    def split(self, df: DataFrame, digest: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        page_col = _unique_name()
        words_col = _unique_name()
        page, word, mask = self._address(digest)
        joined = df.join(
            broadcast(self._pages.toDF(page_col, words_col)),
            page == col(page_col),
            "left",
        )
        may_match = get(words_col, word).bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(may_match).drop(page_col, words_col), joined.filter(
            ~may_match
        ).drop(page_col, words_col)

    def _address(self, digest: Column) -> tuple[Column, Column, Column]:
        rehash = xxhash64(digest)
        one = lit(1).cast("long")
        bit_positions = [
            shiftright(rehash, 6 * probe).bitwiseAND(63).cast("int")
            for probe in range(self._n_probes)
        ]
        mask = reduce(
            Column.bitwiseOR,
            [call_function("shiftleft", one, position) for position in bit_positions],
        )
        word = pmod(shiftright(rehash, 6 * _MAX_PROBES), lit(_WORDS_PER_PAGE)).cast(
            "int"
        )
        return pmod(digest, lit(self._n_pages)), word, mask


class KeySet:
    """The distinct rows of ``keys``, for membership tests on the same-named columns of other DataFrames.

    As in SQL, nulls never match unless ``null_safe`` is set. Filtered rows keep their columns and duplicates.
    Nothing larger than ``max_broadcast_bytes`` is broadcast.
    """

    def __init__(
        self,
        keys: DataFrame,
        null_safe: bool = False,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._names = keys.columns
        self._nulls_match = null_safe
        self._max_bytes = max_broadcast_bytes
        self._keys = checkpoint(
            keys.toDF(*[_unique_name() for _ in keys.columns]).distinct()
        )
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        self.n_keys, self.n_bytes = self._keys.agg(
            count("*"), coalesce(F.sum(row_bytes), lit(0))
        ).first()

    def semi_join(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates, _ = self._screen(df)
        return self._join(candidates, self._keys, "inner")

    def anti_join(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. The Bloom filter path scans twice to avoid shuffling them."""
        (candidates, definite_misses), match_col = self._screen(df), _unique_name()
        joined = self._join(
            candidates, self._keys.withColumn(match_col, lit(True)), "left"
        )
        unmatched = joined.filter(isnull(match_col)).drop(match_col)
        return (
            unmatched if definite_misses is None else definite_misses.union(unmatched)
        )

    def _screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        # Equal values only hash equally if they have the same type and, for strings, a binary collation.
        common_types = [
            field.dataType for field in df.select(*self._names).union(self._keys).schema
        ]
        is_hashable = not any(
            "collate" in dtype.simpleString() for dtype in common_types
        )
        if (
            self.n_bytes <= self._max_bytes
            or self.n_keys * MIN_BITS_PER_KEY > 8 * self._max_bytes
            or not is_hashable
        ):
            return df, None

        def hash_columns(names: Sequence[str]) -> Column:
            return xxhash64(
                *[col(name).cast(dtype) for name, dtype in zip(names, common_types)]
            )

        n_bytes = min(self.n_keys * BITS_PER_KEY // 8, self._max_bytes)
        bloom = BloomFilter(
            self._keys, hash_columns(self._keys.columns), self.n_keys, n_bytes
        )
        return bloom.split(df, hash_columns(self._names))

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join to distinct keys, so no rows are duplicated. Catalyst would push a true semi join below the filter."""
        column_pairs = [
            (col(left), col(right))
            for left, right in zip(self._names, self._keys.columns)
        ]
        conditions = [
            left.eqNullSafe(right) if self._nulls_match else left == right
            for left, right in column_pairs
        ]
        hinted_keys = (
            broadcast(keys) if self.n_bytes <= self._max_bytes else keys.hint("merge")
        )
        return df.join(hinted_keys, conditions, how).drop(*self._keys.columns)


def _unique_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"
