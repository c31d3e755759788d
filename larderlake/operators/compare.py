"""Comparison of two tables, or two versions of the same table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from larderlake.operators.joins import KeySet

_BLOCK_COLUMN = "_block"


def count_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of rows added and removed in ``second``.

    The comparison is null-safe, uses all columns and counts each duplicate separately. A single
    aggregation replaces two ``exceptAll`` calls and two counts.
    """
    row_counts = (
        first.selectExpr("*", "1 AS _first", "0 AS _second")
        .unionByName(second.selectExpr("*", "0 AS _first", "1 AS _second"))
        .groupBy(*first.columns)
        .agg(F.sum("_first").alias("_first"), F.sum("_second").alias("_second"))
    )
    return row_counts.selectExpr(
        "zeroifnull(sum(_first)) AS rows_first",
        "zeroifnull(sum(_second)) AS rows_second",
        "zeroifnull(sum(greatest(_second - _first, 0))) AS rows_added",
        "zeroifnull(sum(greatest(_first - _second, 0))) AS rows_removed",
    )


def count_changes(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Like :func:`count_differences`, optimized for stored table versions with few changes."""
    changes = count_differences(*drop_matching_blocks(first, second, key))
    return changes.select(
        first.select(F.count("*")).scalar().alias("rows_first"),
        second.select(F.count("*")).scalar().alias("rows_second"),
        "rows_added",
        "rows_removed",
    )


def drop_matching_blocks(
    first: DataFrame, second: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return both tables without the key blocks whose rows are identical on both sides.

    A block groups keys that differ only in their last two characters. Every row is scanned, but each
    task shuffles only a row count and a 128-bit checksum per block. Keys may be duplicated or null.
    """
    key_str = F.col(key).cast("string")
    block = F.left(key_str, F.length(key_str) - 2)
    hash_cols = [
        col
        for f in first.schema
        for col in _hash_inputs(F.col(f"`{f.name}`"), f.dataType)
    ]
    hashes = {f"hash_{seed}": F.xxhash64(F.lit(seed), *hash_cols) for seed in (1, 2)}

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        aliased_hashes = (value.alias(name) for name, value in hashes.items())
        return df.select(
            block.alias(_BLOCK_COLUMN), F.lit(sign).alias("sign"), *aliased_hashes
        )

    # Sum 32-bit hash halves so the total fits in a long. Overflow gives null, treated as a mismatch.
    halves = [
        half for name in hashes for half in (f"{name} >> 32", f"{name} & {2**32 - 1}")
    ]
    match_expr = " AND ".join(
        f"try_sum(sign * ({term})) <=> 0" for term in ["1", *halves]
    )
    blocks = hash_rows(first, 1).union(hash_rows(second, -1)).groupBy(_BLOCK_COLUMN)
    mismatched = KeySet.stored(
        blocks.agg(F.expr(match_expr).alias("same")).filter("NOT same"), _BLOCK_COLUMN
    )
    if not mismatched.size:
        return first.limit(0), second.limit(0)
    sides = (df.withColumn(_BLOCK_COLUMN, block) for df in (first, second))
    return tuple(mismatched.keep_null_safe(df).drop(_BLOCK_COLUMN) for df in sides)


def _hash_inputs(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield the columns to hash for a value, with null flags because Spark's hashes skip nulls."""
    yield value.isNull()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _hash_inputs(value[field.name], field.dataType)
    else:
        yield F.to_json(value) if isinstance(data_type, (ArrayType, MapType)) else value
