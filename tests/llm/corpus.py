"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "_row _salt _text_hash a.b end fingerprint key leaf length matches offset rank root row score "
    "secrets shard size slot start words"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = "ghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words that will not match any part of a credential or licence."""
    rng = random.Random(str(seed))
    lengths = rng.choices(range(4, 8), k=num_words)
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def assert_passed_through(rows: list, *excluded: str) -> None:
    assert {
        row[name] for row in rows for name in CLASHING_COLUMNS if name not in excluded
    } == {"mine"}
