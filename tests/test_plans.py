"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from datetime import date

from larderlake import runtime
from larderlake.analytics.market_basket import delivered_baskets
from larderlake.datasets import ORDERS
from larderlake.operators.joins import BROADCAST_BYTES, KeySet
from larderlake.plans import gold
from larderlake.plans.sql_reports import product_return_summary_sql
from larderlake.plans.views import SilverViews
from tests.builders import line
from tests.support import get_executed_plan


def test_partial_deduplication_runs_before_shuffle(spark, dirty_dir):
    plan = get_executed_plan(SilverViews(spark, dirty_dir).order_items)
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_order_totals_join_avoids_extra_shuffle(spark, dirty_dir):
    plan = get_executed_plan(SilverViews(spark, dirty_dir).orders)
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_sum" in plan and "Broadcast" not in plan


def test_basket_products_are_deduplicated_before_order_join(
    spark, dirty_dir, monkeypatch
):
    captured_dfs = []
    materialize = runtime.materialize
    monkeypatch.setattr(
        runtime, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    views = SilverViews(spark, dirty_dir)
    delivered_baskets(views.order_items, views.order_headers)
    _, before_join = get_executed_plan(captured_dfs[0]).split("SortMergeJoin")
    assert re.search(r"HashAggregate\(keys=\[order_id#\d+, product_id", before_join)


def test_only_small_key_sets_are_broadcast(spark):
    small_df = spark.range(100).selectExpr("string(id) AS id")
    large_df = spark.range(BROADCAST_BYTES // 1000).selectExpr(
        "lpad(id, 1000, '0') AS id"
    )
    assert "Broadcast" in get_executed_plan(KeySet.of(small_df, "id").keep(small_df))
    assert "SortMergeJoin" in get_executed_plan(
        KeySet.of(large_df, "id").remove(small_df)
    )


def test_merge_key_range_is_pushed_down_to_table_scan(spark, lake):
    table = lake.silver(ORDERS)
    table.overwrite(spark.range(100).selectExpr("string(id) AS id"))
    keys = KeySet.of(spark.range(70, 73).selectExpr("string(id) AS id"), "id")
    plan = get_executed_plan(keys.keep(table.read()))
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,72)" in plan


def test_gold_uses_predicate_pushdown_and_column_pruning(spark, lake, dirty_dir):
    table = lake.silver(ORDERS)
    table.overwrite(SilverViews(spark, dirty_dir).orders)
    plan = get_executed_plan(gold.summarize_revenue(table.read()))
    assert "EqualTo(status,delivered)" in plan and "payment_mode" not in plan
