"""Null-safe and skew-aware join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderlake.operators.skew import (
    SALT,
    find_hot_keys,
    salt_hot_keys,
    can_aqe_detect_skew,
    prepare_for_skew_join,
)
from larderlake.runtime import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ROW = 48

# Bloom filter sizing: one 64-bit word per roughly four keys, capped to fit in a broadcast.
_KEY_BYTES_PER_WORD = 256
_MAX_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames in ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    return _join_on(left, right, keys, how, null_safe=True)


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    also: Column | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, which may be skewed on the join key, to ``dimension``.

    ``how`` is inner, left, semi or anti, and ``also`` is an additional join condition. Hot keys are
    left to adaptive query execution (AQE) if it can split them, and are salted otherwise. Salting
    requires a scan to find them, of either ``facts`` or ``hot_in``, its stored source rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if can_aqe_detect_skew(facts.sparkSession):
        dimension = prepare_for_skew_join(dimension)
    else:
        hot_keys = find_hot_keys(facts if hot_in is None else hot_in, keys)
        facts, dimension, keys = salt_hot_keys(facts, dimension, keys, hot_keys)
    if null_safe or also is not None:
        return _join_on(facts, dimension, keys, how, null_safe, also).drop(SALT)
    return facts.join(dimension, keys, how).drop(SALT)


def disable_broadcast(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join on an input of unbounded size, so that neither side is broadcast.

    Spark estimates sizes from compressed files and can put millions of rows at a few megabytes.
    A sort-merge join spills instead of failing, and reuses existing partitioning on the join key.
    """
    return side.hint("merge")


def estimate_key_bytes(key: str) -> Column:
    """Estimate the broadcast size in bytes of a row containing only the string column ``key``."""
    return F.zeroifnull(F.octet_length(key)) + _BYTES_PER_ROW


@dataclass(frozen=True)
class KeySet:
    """A single-column DataFrame of ``keys``, possibly with duplicates, used to filter other rows.

    ``size`` is the sum of :func:`estimate_key_bytes` over the keys. Small sets use a broadcast join
    and large sets a shuffle join. A bounded-size Bloom filter drops most non-matching rows before
    that shuffle.
    """

    keys: DataFrame
    size: int | None
    bounds: Sequence[str | None] = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeySet:
        """Build a key set from ``rows``, computing its size and bounds in one scan of ``key``."""
        size, *bounds = rows.agg(
            F.sum(estimate_key_bytes(key)), F.min(key), F.max(key)
        ).first()
        return cls(rows.select(key), size, bounds)

    @classmethod
    def stored(cls, rows: DataFrame, key: str) -> KeySet:
        """Materialize and size a key set in one pass, for ``rows`` that are costly to compute."""
        keys, metrics = materialize_with_metrics(
            rows.select(key), size=F.sum(estimate_key_bytes(key))
        )
        return cls(keys, metrics["size"])

    @property
    def is_small(self) -> bool:
        return (self.size or 0) <= BROADCAST_BYTES

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a non-null key in the set.

        The bounds are pushed down to the scan, which skips older files when IDs increase over time.
        """
        (key,) = self.keys.columns
        if self.bounds:
            rows = rows.filter(F.col(key).between(*self.bounds))
        return self._narrowed(rows).join(self._join_side(), key, "semi")

    def keep_null_safe(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, using null-safe equality."""
        return join_null_safe(
            self._narrowed(rows), self._join_side(), self.keys.columns, "semi"
        )

    def remove(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, using null-safe equality."""
        return join_null_safe(rows, self._join_side(), self.keys.columns, "anti")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Matching is null-safe. ``rows`` is never shuffled, regardless of the number of keys.
        """
        if self.is_small:
            return self.keep_null_safe(rows), self.remove(rows)
        key = F.col(*self.keys.columns)
        num_words = min(self.size // _KEY_BYTES_PER_WORD + 1, _MAX_WORDS)
        word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(F.hash(key), shift).bitwiseAND(63) for shift in (0, 6, 12)
        )
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", one, position) for position in positions
        )
        mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        bloom = self.keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        probed = rows.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
        may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
        candidates = probed.filter(may_match)
        unmatched = probed.filter(~may_match)
        return candidates.drop(*bloom.columns), unmatched.drop(*bloom.columns)

    def _narrowed(self, rows: DataFrame) -> DataFrame:
        return rows if self.is_small else self.split(rows)[0]

    def _join_side(self) -> DataFrame:
        return (
            F.broadcast(self.keys)
            if self.is_small
            else disable_broadcast(self.keys.distinct())
        )


def _join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    also: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    conditions = [
        F.expr(f"`{key}` {operator} `{alias}`") for key, alias in aliases.items()
    ]
    if also is not None:
        conditions.append(also)
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
