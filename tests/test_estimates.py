"""Tests that sketch-based estimates match the exact results within their error bounds."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from larderlake.analytics import estimates
from larderlake.operators.skew import heavy_hitters
from tests.support import query_duckdb, collect_tuples


@pytest.fixture(params=["dirty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, data_dir):
    daily_customers = defaultdict(dict)
    for city, day, customers in query_duckdb(
        data_dir,
        """SELECT city, order_date::DATE, list(customer_id) FROM {{silver_orders}}
           WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
           GROUP BY ALL""",
    ):
        daily_customers[city][day] = customers

    def count_active(city, end_date, days):
        ids_in_window = (
            ids
            for day, ids in daily_customers[city].items()
            if 0 <= (end_date - day).days < days
        )
        return len(set().union(*ids_in_window))

    actual = collect_tuples(estimates.approx_active_customers(spark, data_dir))
    assert len(actual) == sum(map(len, daily_customers.values()))
    for city, day, *counts in actual:
        assert day in daily_customers[city]
        assert counts == pytest.approx(
            [count_active(city, day, n) for n in (1, 7, 28)], rel=0.03, abs=1
        )


def test_basket_quantiles(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT city, date_trunc('month', order_date)::DATE, list(order_total)
           FROM {{silver_orders}} WHERE status = 'delivered' AND order_total IS NOT NULL
           GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_basket_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for city, month, totals in groups:
        count, *quantiles = actual[city, month]
        assert count == len(totals) and set(quantiles) <= set(totals)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(total < quantile for total in totals)
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(total <= quantile for total in totals)
                >= (probability - 0.001) * count - 1
            )


def test_heavy_products(spark, data_dir):
    sql = "SELECT product_id, count(*) FROM raw_order_items WHERE product_id NOTNULL GROUP BY ALL"
    counts = dict(query_duckdb(data_dir, sql))
    total = sum(counts.values())
    actual = collect_tuples(estimates.approx_heavy_products(spark, data_dir))
    assert {row[0] for row in actual} >= {
        key for key, n in counts.items() if n >= 0.005 * total
    }
    for product, estimate, total_rows in actual:
        assert total_rows == total and counts[product] >= 0.004 * total
        assert estimate == pytest.approx(counts[product], abs=0.00035 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id < 2000 THEN 'early' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(f"{value_expr} AS value")
    actual = {
        value: n for value, n, _ in collect_tuples(heavy_hitters(df, "value", 0.005))
    }
    assert actual == pytest.approx({"early": 2_000, "hot": 132_667}, abs=140)
    with pytest.raises(ValueError, match="too small"):
        heavy_hitters(df, "value", 0.0001)


def test_category_overlap(spark, data_dir):
    audiences = query_duckdb(
        data_dir,
        """SELECT category, list(customer_id) FROM {{sold_lines}}
           WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
    )
    expected = {
        (a, b): pytest.approx(
            (len({*ids_a, *ids_b}), len({*ids_a} & {*ids_b})), rel=0.03
        )
        for (a, ids_a), (b, ids_b) in combinations(sorted(audiences), 2)
    }
    actual = collect_tuples(estimates.approx_category_overlap(spark, data_dir))
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )


def test_overlaps_stay_within_tolerance_when_audiences_exceed_sketch_capacity(spark):
    customer_id = F.col("id")
    conditions = {
        "a": customer_id < 200_000,
        "b": customer_id >= 100_000,
        "c": customer_id < 10,
    }
    categories = F.explode(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    sales_df = spark.range(300_000).select(categories, customer_id.cast("string"))
    actual = collect_tuples(
        estimates.estimate_audience_overlaps(sales_df.toDF("category", "customer_id"))
    )
    exact = {
        ("a", "b"): (300_000, 100_000),
        ("a", "c"): (200_000, 10),
        ("b", "c"): (200_010, 0),
    }
    assert {row[:2]: row[2:] for row in actual} == {
        pair: pytest.approx(sizes, abs=0.03 * sizes[0]) for pair, sizes in exact.items()
    }
