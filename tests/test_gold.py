"""Tests for the four gold tables and their SQL equivalents against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from larderlake.plans import gold
from tests.builders import delivery_attempt, line, order, raw, write_data_dir
from tests.support import collect_tuples

NO_DETAILS = (None,) * 6
EXPECTED = {
    "daily_revenue_by_city": [
        (None, "Avonby", 10, 1, 10),
        (date(2024, 1, 1), None, 0, 0, None),
        (date(2024, 1, 1), "Avonby", Decimal("30.01"), 2, Decimal("15.01")),
    ],
    "product_return_summary": [
        ("P1", None, None, 2, 7, 0.2857),
        ("P1", "renamed", None, 0, 1, 0.0),
        ("sample", None, None, 0, 0, None),
        ("uncounted", None, None, None, None, None),
    ],
    "delivery_zone_performance": [(None, None, None, 0), ("Docks", 30.01, 0.3333, 3)],
    "customer_summary": [
        ("C1", *NO_DETAILS, 30, 2, datetime(2024, 1, 1, 10)),
        (None, *NO_DETAILS, 0, 0, None),
        ("C2", *NO_DETAILS, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[raw(customer_id=key) for key in ("C1", "C2", None)],
        raw_orders=[
            order("O1", customer_id="C1"),
            order("guest", customer_id="", order_date="2024-01-01 00:00:00"),
            order("undated", customer_id="C1", order_date="yesterday"),
            order("sent back", customer_id="C2"),
            order("sent back", "2024-01-05", customer_id="C2", status="returned"),
            order("called off", customer_id="C2", status="cancelled"),
            order(None, city=None),
        ],
        raw_order_items=[
            line("L1", "O1", qty=2),
            line("L2", "O1", product_id="sample", qty=0),
            line("L3", "guest", unit_price=10.01),
            line("L4", "undated", product_name="renamed"),
            line("L5", "sent back", qty=2),
            line("L6", "sent back", product_id="uncounted", qty=None),
            line("L7", "called off", qty=2),
            line("L8", None, qty=50),
        ],
        raw_delivery_logs=[
            delivery_attempt("D1", zone="Docks"),
            delivery_attempt("D2", zone="Docks", delivery_time="2024-01-01 10:30:01"),
            delivery_attempt(
                "D3", zone="Docks", status="failed", delivery_time="2024-01-01 12:00:00"
            ),
            delivery_attempt(None, status="failed"),
        ],
    )


def test_refresh_fully_overwrites_existing_table(spark, dirty_dir, shop_dir, tmp_path):
    gold.delivery_zone_performance(spark, dirty_dir, out_dir=str(tmp_path))
    refreshed_df = gold.delivery_zone_performance(
        spark, shop_dir, out_dir=str(tmp_path)
    )
    assert collect_tuples(refreshed_df) == EXPECTED["delivery_zone_performance"]
