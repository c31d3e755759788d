"""Deduplication rules for choosing which version of a record to keep.

Versions are ranked by load date descending, file name descending, then content ascending with
nulls first. Only identical rows can tie, so the result is deterministic regardless of input
partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.datasets import LOAD_DATE, SOURCE_FILE


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], content_cols: Sequence[str]
) -> DataFrame:
    """Return the top-ranked row for each key, treating null keys as equal.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row per
    key, however many duplicates it reads. Rows without load columns are ranked by content alone.
    """
    latest_first = [
        F.desc(name) for name in (LOAD_DATE, SOURCE_FILE) if name in df.columns
    ]
    tie_breakers = [column for column in content_cols if column not in keys]
    rank_window = Window.partitionBy(*keys).orderBy(*latest_first, *tie_breakers)
    ranked = df.withColumn("_rank", F.row_number().over(rank_window))
    return ranked.filter("_rank = 1").drop("_rank")


def wins_or_ties(other_col: str, content_cols: Sequence[str]) -> Column:
    """Return whether the row ranks at least as high as the version in the struct ``other_col``."""
    load_cols = [LOAD_DATE, SOURCE_FILE]
    other_load_cols = [f"{other_col}.{column}" for column in load_cols]
    other_content_cols = [f"{other_col}.{column}" for column in content_cols]
    # Load columns rank descending but content ranks ascending, so the content operands are swapped.
    return F.struct(*load_cols, *other_content_cols) >= F.struct(
        *other_load_cols, *content_cols
    )
