"""Tests that hot join keys are salted when adaptive query execution (AQE) would miss the skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from larderlake.operators import skew
from larderlake.operators.joins import (
    join_null_safe,
    disable_broadcast,
    skew_aware_join,
)
from larderlake.operators.skew import can_aqe_detect_skew
from tests.support import assert_same_rows

ROW_COUNT = 36_000


@pytest.fixture
def facts(spark, settings):
    """Build a skewed fact table where a third of the keys are 0 and a third are null.

    AQE is disabled so that Spark cannot split the skewed partitions.
    """
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, ROW_COUNT, numPartitions=32).selectExpr(key_expr, "id")


@pytest.fixture
def dimension(spark):
    """Build a dimension table with a narrower key type and only some fact keys, including null."""
    return disable_broadcast(
        spark.range(ROW_COUNT // 2).selectExpr(
            "int(nullif(id, 1)) AS key", "-id AS detail"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    assert_same_rows(
        skew_aware_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_hot_null_key_matches_in_null_safe_join(facts, dimension):
    expected_df = join_null_safe(facts, dimension, ["key"])
    assert_same_rows(
        skew_aware_join(facts, dimension, "key", null_safe=True), expected_df
    )


def test_salting_distributes_hot_keys_across_partitions(facts, dimension):
    def get_max_partition_rows(df):
        partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("detail")
        )
        return max(count for _, count, _ in partition_stats_df.collect())

    unsalted_df = facts.join(dimension, "key", "left")
    salted_df = skew_aware_join(facts, dimension, "key", "left")
    assert get_max_partition_rows(unsalted_df) >= ROW_COUNT / 3
    assert get_max_partition_rows(salted_df) < ROW_COUNT / 10


def test_heavy_hitter_sketch_is_reused_across_joins(facts, dimension, monkeypatch):
    skew_aware_join(facts, dimension, "key")
    monkeypatch.delattr(skew, "heavy_hitters")
    skew_aware_join(
        skew_aware_join(facts, dimension, "key").drop("detail"),
        dimension,
        "key",
        hot_in=facts,
    )


def test_aqe_skew_detection_is_not_relied_on_with_many_shuffle_partitions(
    spark, settings
):
    assert can_aqe_detect_skew(spark)
    settings({"spark.sql.shuffle.partitions": "20000"})
    assert not can_aqe_detect_skew(spark)
