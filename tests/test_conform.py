"""Tests for bronze-to-silver transformations, using small inputs with hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

from larderlake.datasets import CUSTOMERS, DELIVERY_LOGS, ORDER_ITEMS, ORDERS
from larderlake.plans import conform
from larderlake.plans.exports import collapse_duplicates
from larderlake.plans.views import SilverViews
from tests.builders import delivery_attempt, make_bronze_df, make_df, line, order, raw
from tests.support import assert_same_rows


def test_latest_version_is_chosen_by_load_desc_then_file_desc_then_content_asc(spark):
    bronze = make_bronze_df(
        spark,
        ORDERS,
        order("by load", "2024-01-01", file="z", city="A"),
        order("by load", "2024-01-02", file="a", city="B"),
        order("by file", file="Z", city="A"),
        order("by file", file="a", city="B"),
        order("by content", city="b"),
        order("by content", city="B"),
        order("null first", city=""),
        order("null first", city=None),
        *[order("copied")] * 3,
        order(None, city="B"),
        order(None, city="C"),
    )
    expected = [
        (order_id, "B") for order_id in ("by load", "by file", "by content", None)
    ]
    expected += [("null first", None), ("copied", "Avonby")]
    for df in (bronze.coalesce(1), bronze.repartition(5)):
        assert_same_rows(
            conform.get_latest_versions(df, ORDERS).select("order_id", "city"), expected
        )


def test_customers_are_masked_cast_and_not_filled_from_older_versions(spark):
    # The contact data is synthetic.
    bronze = make_bronze_df(
        spark,
        CUSTOMERS,
        raw(
            customer_id="C1",
            email="old@example.org",
            phone="555-0100",
            loyalty_points=9,
        ),
        raw(
            "2024-01-02",
            customer_id="C1",
            email="new@example.org",
            registered_on="2022-11-30",
        ),
        raw(customer_id="C2", phone="", registered_on="30/11/2022", loyalty_points=-4),
    )
    email_hash, empty_hash = (
        hashlib.sha256(text).hexdigest() for text in (b"new@example.org", b"")
    )
    assert_same_rows(
        conform.conform_customers(bronze)
        .select(CUSTOMERS.columns)
        .drop("name", "city"),
        [
            ("C1", email_hash, None, date(2022, 11, 30), None),
            ("C2", None, empty_hash, None, -4),
        ],
    )


def test_order_item_amounts_are_computed_from_rounded_inputs(spark):
    cases = {
        (4, 12.5, 20.0): ("40.00", "10.00"),
        (5, 7.0, 0.0): ("35.00", "0.00"),
        (3, 16.665, 0.0): ("50.01", "0.00"),
        (1, 0.05, 50.0): ("0.03", "0.03"),
        (-2, 3.0, 150.0): ("3.00", "-9.00"),
        (1, 3.0, None): (None, None),
        (1, 3.0, 1000.0): (None, None),
        (1, 4006381333.0, 0.0): (None, None),
        (2, 99999999.0, 0.0): (None, "0.00"),
    }
    rows = [
        line(
            str((qty, price, discount)),
            "O1",
            qty=qty,
            unit_price=price,
            discount_pct=discount,
        )
        for qty, price, discount in cases
    ]
    order_items = conform.conform_order_items(
        make_bronze_df(spark, ORDER_ITEMS, *rows, *rows)
    )
    assert_same_rows(
        order_items.selectExpr(
            "item_id", "string(net_price)", "string(discount_amount)"
        ),
        [(str(case), *amounts) for case, amounts in cases.items()],
    )


def test_order_totals_aggregate_latest_order_items(spark):
    order_items = make_bronze_df(
        spark,
        ORDER_ITEMS,
        line("L1", "plain", discount_pct=10.0),
        line("L2", "plain", qty=None),
        line("L3", "emptied"),
        line("L3", "plain", "2024-01-02"),
        line("L4", "huge", unit_price=6e7),
        line("L5", "huge", unit_price=6e7),
        line("L6", None),
        line("L7", "unknown"),
    )
    headers = make_bronze_df(
        spark, ORDERS, *map(order, ["plain", "emptied", "huge", None])
    )
    orders = conform.conform_orders(headers, conform.conform_order_items(order_items))
    assert_same_rows(
        orders.select("order_id", "order_total", "total_discount"),
        [("plain", 19, 1), ("emptied", 0, 0), ("huge", None, 0), (None, 0, 0)],
    )


def test_conforms_rows_and_totals_from_external_sources(spark):
    source_row = ("O1", "", "2024-01-01 10:00:00", "Avonby", "cash", "delivered")
    headers = conform.conform_order_headers(
        make_df(spark, ORDERS.schema, [source_row, source_row])
    )
    schema = "order_id string, order_total double, total_discount double"
    orders = conform.attach_totals(
        headers, make_df(spark, schema, [("O1", 87.25, 4.0)])
    )
    assert_same_rows(
        orders.select("customer_id", "order_total"), [(None, Decimal("87.25"))]
    )


def test_empty_customer_id_and_order_date_without_seconds_become_null(spark):
    bronze = make_bronze_df(
        spark,
        ORDERS,
        order("O1", customer_id=""),
        order("O2", customer_id=" ", order_date="2024-01-01 10:00"),
    )
    assert_same_rows(
        conform.conform_order_headers(bronze).select(
            "order_id", "customer_id", "order_date"
        ),
        [("O1", None, datetime(2024, 1, 1, 10)), ("O2", " ", None)],
    )


def test_derives_delivery_duration_and_incomplete_flag(spark):
    bronze = make_bronze_df(
        spark,
        DELIVERY_LOGS,
        delivery_attempt("plain", distance_km=2.675),
        delivery_attempt(
            "mixed", pickup_time="2024-01-01 09:59:40", delivery_time="2024-01-01 10:41"
        ),
        delivery_attempt(
            "backwards", delivery_time="2024-01-01 09:45:00", distance_km=float("nan")
        ),
        delivery_attempt("no end", delivery_time=""),
        delivery_attempt("no start", pickup_time="soon"),
        delivery_attempt("failed", status="failed", delivery_time=None),
        delivery_attempt("on its way", status="in_transit"),
        delivery_attempt("no status", status=None),
    )
    columns = ["delivery_id", "delivery_duration_mins", "is_incomplete", "distance_km"]
    assert_same_rows(
        conform.conform_delivery_logs(bronze).select(columns),
        [
            ("plain", 30.0, False, Decimal("2.68")),
            ("mixed", 41.33, False, None),
            ("backwards", -15.0, False, None),
            ("no end", None, True, None),
            ("no start", None, True, None),
            ("failed", None, True, None),
            ("on its way", 30.0, True, None),
            ("no status", 30.0, False, None),
        ],
    )


def test_compacted_bronze_produces_same_silver_rows(spark, dirty_dir):
    views = SilverViews(spark, dirty_dir)
    compacted_df = collapse_duplicates(views.bronze(ORDER_ITEMS), ORDER_ITEMS).select(
        ORDER_ITEMS.bronze_columns
    )
    assert_same_rows(conform.conform_order_items(compacted_df), views.order_items)


def test_id_view_matches_id_columns_of_full_view(spark, dirty_dir):
    views = SilverViews(spark, dirty_dir)
    for dataset in (ORDER_ITEMS, DELIVERY_LOGS):
        ids = views.ids(dataset)
        assert_same_rows(ids, views.of(dataset).select(dataset.columns[:3]))
