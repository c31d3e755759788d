"""Tests that incremental merges match a full rebuild from bronze."""

from __future__ import annotations

from datetime import date

from larderlake.datasets import ORDER_ITEMS, ORDERS
from larderlake.plans import bronze, gold, silver
from tests.builders import make_bronze_df, line
from tests.support import assert_same_rows


def make_batch(spark, orders, order_items):
    return make_bronze_df(spark, ORDERS, *orders), make_bronze_df(
        spark, ORDER_ITEMS, *order_items
    )


def order_date_on_day(day: int) -> dict:
    return {"order_date": f"2024-01-0{day} 10:00:00"}


def test_second_load_on_same_day_returns_only_its_own_rows(
    spark, lake, lake_dir, dirty_dir
):
    first_load = bronze.bronze_orders(spark, dirty_dir, out_dir=lake_dir).collect()
    assert_same_rows(
        bronze.bronze_orders(spark, dirty_dir, out_dir=lake_dir), first_load
    )
    assert lake.bronze(ORDERS).read().count() == 2 * len(first_load) > 0
