"""Order-level analytics: the wide fact table and weekly order outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import ORDERS
from larderlake.functions.columns import has_status
from larderlake.functions.money import ratio, total
from larderlake.functions.times import utc_week
from larderlake.operators.joins import disable_broadcast, skew_aware_join
from larderlake.plans.conform import (
    attach_totals,
    summarize_attempts_per_order,
    aggregate_line_totals,
)
from larderlake.plans.views import SilverViews
from larderlake.sources.lake import publish


def enrich_orders(
    orders: DataFrame,
    order_items: DataFrame,
    delivery_logs: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Enrich each order with line totals, customer attributes and delivery attempt metrics.

    Lines and attempts are each aggregated to one row per order before joining, which avoids join
    fan-out and skew from very large orders.
    """
    line_totals = aggregate_line_totals(
        order_items,
        F.count("*").alias("line_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("qty").alias("units"),
    )
    customer_dim = customers.select(
        "customer_id", F.col("city").alias("home_city"), "registered_on"
    )
    facts = attach_totals(orders.select(ORDERS.columns), line_totals).join(
        disable_broadcast(summarize_attempts_per_order(delivery_logs)),
        "order_id",
        "left",
    )
    return (
        skew_aware_join(facts, disable_broadcast(customer_dim), "customer_id", "left")
        .select(
            *ORDERS.columns,
            *line_totals.columns[1:],
            *customer_dim.columns[1:],
            "attempts",
            "failed_attempts",
            "first_pickup",
            "delivered_at",
        )
        .fillna(
            0, ["line_count", "product_count", "units", "attempts", "failed_attempts"]
        )
    )


def weekly_outcomes(orders: DataFrame) -> DataFrame:
    """Aggregate order outcomes per week, city and payment mode."""
    delivered, returned, cancelled = (
        F.count_if(has_status(status))
        for status in ("delivered", "returned", "cancelled")
    )
    order_count = F.count("*")
    lost_value = F.when(has_status("returned", "cancelled"), F.col("order_total"))
    return orders.groupBy(
        utc_week("order_date").alias("week_start"), "city", "payment_mode"
    ).agg(
        order_count.alias("order_count"),
        delivered.alias("delivered_orders"),
        returned.alias("returned_orders"),
        cancelled.alias("cancelled_orders"),
        (order_count - delivered - returned - cancelled).alias("other_orders"),
        ratio(cancelled, order_count).alias("cancel_rate"),
        ratio(returned, delivered + returned).alias("return_rate"),
        total(lost_value).alias("lost_value"),
    )


def order_facts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish a wide order fact table with line, customer and delivery data.

    Each silver order is enriched with line, product and unit counts, the customer's home city and
    sign-up date, attempt and failure counts, and first pickup and first successful delivery times.
    """
    views = SilverViews(spark, data_dir)
    facts = enrich_orders(
        views.order_headers, views.order_items, views.delivery_logs, views.customers
    )
    return publish(facts, "order_facts", out_dir)


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cancellation rate, return rate and lost value by city and payment mode.

    The denominator of the return rate is delivered plus returned orders.
    """
    return weekly_outcomes(SilverViews(spark, data_dir).orders)
