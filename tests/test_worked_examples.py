"""Tests that run jobs on small synthetic inputs and compare with hand-calculated results."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from larderlake.catalog import discover_jobs
from tests.builders import delivery_attempt, line, order, raw, write_data_dir
from tests.support import assert_same_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_data_dir(tmp_path, **tables)
    )


def make_sales_tables(*purchases: tuple[str | None, str, int]) -> dict:
    """Build a delivered order and line item per (customer, date, quantity), at 10.00 per unit."""
    keyed_purchases = [
        (f"O{index}", *purchase) for index, purchase in enumerate(purchases)
    ]
    return {
        "raw_orders": [
            order(key, customer_id=customer_id, order_date=f"{day} 10:00:00")
            for key, customer_id, day, _ in keyed_purchases
        ],
        "raw_order_items": [
            line(key, key, qty=qty) for key, _, _, qty in keyed_purchases
        ],
    }


def test_restatements_reflect_late_line_item_city_change_and_return(run):
    orders = [
        order("O1", "2024-01-02"),
        order("O1", "2024-01-04"),
        order("O1", "2024-01-05", city="Côte"),
        order("O1", "2024-01-06", city="Côte", status="returned"),
    ]
    lines = [line("L1", "O1", "2024-01-02"), line("L2", "O1", "2024-01-03", qty=2)]
    changes = [(2, "Avonby", 10, 1), (3, "Avonby", 20, 0), (5, "Avonby", -30, -1)]
    changes += [(5, "Côte", 30, 1), (6, "Côte", -30, -1)]
    assert_same_rows(
        run("revenue_restatements", raw_orders=orders, raw_order_items=lines),
        [(date(2024, 1, load_day), JANUARY, *change) for load_day, *change in changes],
    )


def test_revenue_cube_sums_revenue_and_counts_distinct_orders(run):
    orders = [
        order("O1", customer_id="C1"),
        order("O2"),
        order("O3", status="returned"),
    ]
    lines = [line("L1", "O1", category="Pantry", discount_pct=50.0), line("L2", "O1")]
    lines += [line("L3", "O2"), line("L4", "O3")]
    by_category = [
        (0, "Pantry", 5, 5, 1, 1),
        (0, None, 20, 0, 2, 1),
        (1, None, 25, 5, 2, 1),
    ]
    groupings = [
        (0, JANUARY, "Avonby"),
        (2, JANUARY, None),
        (4, None, "Avonby"),
        (6, None, None),
    ]
    assert_same_rows(
        run("revenue_cube", raw_orders=orders, raw_order_items=lines),
        [
            (level + category_bit, *dims, *rest)
            for level, *dims in groupings
            for category_bit, *rest in by_category
        ],
    )


def test_rfm_scores_count_strictly_lower_ranked_customers(run):
    purchases = [("a", "2024-03-24", 1), ("a", "2024-03-01", 1), ("b", "2024-03-15", 2)]
    purchases += [("c", "2024-03-26", 5), (None, "2024-03-24", 9)]
    assert_same_rows(
        run("customer_rfm", **make_sales_tables(*purchases)),
        [
            ("a", 1, 2, 20, 2, 4, 1),
            ("b", 10, 1, 20, 1, 1, 1),
            ("c", -1, 1, 50, 4, 1, 4),
        ],
    )


def test_customer_history_adds_version_for_reverted_city_but_not_loyalty_points(run):
    def make_customer(day, city, points):
        identity = {"customer_id": "C1", "name": "Ann", "email": "ann@example.org"}
        return raw(f"2024-01-0{day}", city=city, loyalty_points=points, **identity)

    loads = [
        make_customer(1, "Avonby", 0),
        make_customer(2, "Avonby", 5),
        make_customer(3, "Côte", 5),
        make_customer(4, "Avonby", 5),
    ]
    contact = "Ann", hashlib.sha256(b"ann@example.org").hexdigest(), None
    assert_same_rows(
        run("customer_history", raw_customers=[*loads, raw(name="no id")]),
        [
            ("C1", 1, *contact, "Avonby", date(2024, 1, 1), date(2024, 1, 3), False),
            ("C1", 2, *contact, "Côte", date(2024, 1, 3), date(2024, 1, 4), False),
            ("C1", 3, *contact, "Avonby", date(2024, 1, 4), None, True),
        ],
    )


def test_cumulative_cohort_value_is_averaged_over_all_members(run):
    cohort = [raw(customer_id=key, registered_on="2024-02-20") for key in "abcd"]
    purchases = [("a", "2024-01-31", 9), ("a", "2024-02-01", 1), ("b", "2024-02-29", 3)]
    purchases += [
        ("a", "2024-04-01", 1),
        ("a", "2024-04-02", 1),
        ("unknown", "2024-04-02", 9),
    ]
    assert_same_rows(
        run(
            "cohort_retention_value",
            raw_customers=cohort,
            **make_sales_tables(*purchases),
        ),
        [(FEBRUARY, 0, 4, 2, 0.5, 40, 10.0), (FEBRUARY, 2, 4, 1, 0.25, 20, 15.0)],
    )


def test_rule_checks_skip_inapplicable_rows(run):
    lines = [line("L1", "O"), line("L3", "O", qty=0), line("L2", "O", qty=-1)]
    checks_df = run(
        "silver_rule_checks", raw_order_items=[*lines, line("L4", "O", qty=None)]
    )
    assert_same_rows(
        checks_df.filter("checked_rows > 0").drop("table_name"),
        [
            ("has_amount", 4, 1, "L4", 0.25, False),
            ("positive_quantity", 3, 2, "L2", 2 / 3, False),
            ("positive_price", 4, 0, None, 0.0, True),
            ("discount_within_0_and_100", 4, 0, None, 0.0, True),
        ],
    )


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(run):
    cities = ["Côte"] * 3 + ["côte"] * 2 + ["Côte ", "Co\u0302te", "Cote", None]
    assert_same_rows(
        run(
            "spelling_variants", raw_orders=[order("O1", city=city) for city in cities]
        ),
        [
            ("raw_orders", "city", spelling, row_count, "Côte", 3)
            for spelling, row_count in (("côte", 2), ("Côte ", 1), ("Co\u0302te", 1))
        ],
    )


def test_repeated_file_loads_distinguish_identical_from_replaced_files(run):
    loads = {
        "same.csv": ("ab", "ba"),
        "replaced.csv": ("ab", "ac"),
        "once.csv": ("aa", ""),
    }
    rows = [
        raw(str(load_date), file, order_id=key)
        for file, contents in loads.items()
        for load_date, keys in zip((JANUARY, FEBRUARY), contents)
        for key in keys
    ]
    assert_same_rows(
        run("repeated_file_loads", raw_orders=rows),
        [
            ("raw_orders", "same.csv", 2, JANUARY, FEBRUARY, 4, True),
            ("raw_orders", "replaced.csv", 2, JANUARY, FEBRUARY, 4, False),
        ],
    )


def test_correction_lag_is_measured_from_first_load_of_record(run):
    versions = [
        order("O1", "2024-01-01", status="pending"),
        order("O1", "2024-01-03", customer_id="C1"),
        order("O1", "2024-01-11", customer_id="C1", status="returned", city=None),
    ]
    assert_same_rows(
        run("corrected_columns", raw_orders=versions).drop("table_name"),
        [
            ("customer_id", 1, 1, 0, 2.0, 2),
            ("status", 2, 0, 0, 6.0, 10),
            ("city", 1, 0, 1, 10.0, 10),
        ],
    )


def test_order_is_attributed_to_zone_of_first_delivery_attempt(run):
    trips = [("O1", "10:00", "success", "Docks"), ("O2", "10:00", "failed", "Docks")]
    trips += [("O2", "11:30", "success", "Hill"), ("O3", "10:00", "failed", "Docks")]
    trips += [("O3", "12:00", "failed", "Docks"), ("O4", "10:00", "in_transit", "Hill")]
    attempts = [
        delivery_attempt(
            key + time,
            order_id=key,
            pickup_time=f"2024-01-01 {time}",
            status=status,
            zone=zone,
        )
        for key, time, status, zone in trips
    ]
    assert_same_rows(
        run("first_attempt_success", raw_delivery_logs=attempts),
        [("Docks", 3, 1 / 3, 1, 1, 2, 90.0)],
    )
