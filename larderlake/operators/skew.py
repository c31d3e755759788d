"""Hot key detection and data skew mitigation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.runtime import shuffle_partitions

SALT = "_salt"
MIN_HOT_KEY_ROWS = 10_000

_MIN_HOT_KEY_SHARE = 0.002
_TRACKED_ITEMS = 10_000
_SKETCHES_PER_MERGE = 256
_PARTITION_COUNT_UPPER_BOUND = 1 << 24

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


def heavy_hitters(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values in at least ``min_share`` of the rows, in one scan that shuffles only sketches.

    A frequent-items sketch has an error of at most 3.5 / slots of the row count, regardless of
    input order. Values within that margin of the threshold are included to avoid false negatives.
    """
    max_error = 3.5 / _TRACKED_ITEMS
    if min_share < 3 * max_error:
        raise ValueError(
            f"shares below {3 * max_error:.2%} are too small for the sketch to resolve"
        )
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    # Merge sketches in two stages, so that no single task receives one from every other task.
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias(
        "merge_group"
    )
    summary = (
        rows.dropna(subset=column)
        .select(column, merge_group)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {_TRACKED_ITEMS}) AS sketch"),
            F.count("*").alias("row_count"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
            F.sum("row_count").alias("total_rows"),
        )
    )
    return (
        summary.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(F.col("count") >= (min_share - max_error) * F.col("total_rows"))
        .toDF(column, "estimated_rows", "total_rows")
    )


def can_aqe_detect_skew(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) can reliably detect and split a hot join key.

    Above 2,000 partitions, Spark by default records only the average size of a task's shuffle
    blocks, which hides the skew.
    """
    get_conf = spark.conf.get
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if any(get_conf(flag).lower() != "true" for flag in aqe_flags):
        return False
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return tracks_skewed_blocks or shuffle_partitions(spark) <= compression_threshold


def prepare_for_skew_join(dimension: DataFrame) -> DataFrame:
    """Prepare the dimension side (one row per key) so AQE can split a hot key on the fact side.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles.
    A side that was just grouped or deduplicated on the key would keep its partitioning, and the
    hot key would end up in one task. Coalescing to more than the current number of partitions
    moves no data, but makes the planner shuffle that side, measure it, and then either
    broadcast it or split the hot key.
    """
    return dimension.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that have more rows than an average shuffle partition.

    This takes one scan to build a sketch. The result is cached for the lifetime of the DataFrame,
    so a loop that repeatedly joins the same materialized rows pays that cost only once.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    cache = _hot_keys_cache.setdefault(rows, {})
    if (cache_key := (num_partitions, *keys)) not in cache:
        hashes = rows.select(F.xxhash64(*keys).alias("key"))
        candidates = heavy_hitters(
            hashes, "key", max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
        ).collect()
        cache[cache_key] = [
            row.key for row in candidates if row.estimated_rows >= MIN_HOT_KEY_ROWS
        ]
    return cache[cache_key]


def salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], hot: list[int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the ``hot`` keys and return both sides and the join keys of an equivalent join.

    Fact rows with a hot key are salted by input partition ID, which is stable across task retries,
    and the matching dimension rows are replicated for every salt value. Keys are identified by
    their bytes, so they must not have a collation.
    """
    if not hot:
        return facts, dimension, list(keys)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    num_salts = F.when(
        key_hash.isin(hot), shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    return (
        facts.withColumn(SALT, F.pmod(F.spark_partition_id(), num_salts)),
        dimension.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, SALT],
    )
