"""Shared Spark helpers for corpus operators: row identity, materialization and broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import materialize_with_metrics

IDENTITY_COLUMNS = ("doc_id", "_text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def identity_columns() -> list[Column]:
    """Return the :data:`IDENTITY_COLUMNS`, which distinguish documents even with null or reused ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("_text_hash"),
    ]


def join_on_identity(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``lookup_df``, which must have at most one row per identity."""
    added_columns = [name for name in lookup_df.columns if name not in IDENTITY_COLUMNS]
    keyed_df = docs.select(F.struct("*").alias("_row"), *identity_columns())
    joined = skew_aware_join(
        keyed_df, lookup_df, IDENTITY_COLUMNS, "left", null_safe=True
    )
    return joined.select(
        *unpack_struct("_row", docs, but=added_columns), *added_columns
    )


def unpack_struct(struct_name: str, df: DataFrame, but: list[str]) -> list[Column]:
    """Extract the columns of ``df``, excluding ``but``, from a struct used to avoid name collisions."""
    return [
        F.col(struct_name)[name].alias(name)
        for name in df.columns
        if name.lower() not in but
    ]


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields to ``df`` as top-level columns."""
    return df.withColumns({name: struct[name] for name in field_names})


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so the result survives executor loss."""
    return store_with_metrics(df)[0]


def store_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also compute the row count (``rows``) and ``metrics`` in the same pass.

    Shuffle files are never read again once the result is materialized, so they are deleted
    immediately instead of waiting for garbage collection. Peak disk usage is then that of the
    largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, rows=F.count(F.lit(1)), **metrics)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting disables it, so concurrent jobs restore its original value.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def hash_sample(df: DataFrame, key: str, max_rows: int, total_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest ``key`` hashes, regardless of partitioning.

    Rows are prefiltered by hash so that tasks don't each contribute ``max_rows`` candidates.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    return (
        df.filter(unit_hash <= (2 * max_rows + 100) / max(total_rows, 1))
        .orderBy(unit_hash)
        .limit(max_rows)
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, using cloudpickle."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
