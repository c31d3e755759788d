"""Cross-table silver audits: referential integrity, consistency and revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import CUSTOMERS, DELIVERY_LOGS, ORDER_ITEMS
from larderlake.functions.columns import (
    all_matching_labels,
    first_matching_label,
    has_status,
)
from larderlake.functions.money import sum_of_amounts, total
from larderlake.functions.times import utc_date
from larderlake.operators.joins import disable_broadcast, skew_aware_join, union_all
from larderlake.plans.conform import summarize_attempts_per_order
from larderlake.plans.views import SilverViews
from larderlake.sources.lake import publish


def find_orphans(
    orders: DataFrame,
    order_items: DataFrame,
    delivery_logs: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return one row per record and referential integrity violation, with any missing id."""

    def find_unmatched(
        problem: str, df: DataFrame, key: str, join_key: str, lookup_df: DataFrame
    ):
        missing_id = F.lit(None).cast("string") if join_key == key else F.col(join_key)
        return skew_aware_join(
            df, disable_broadcast(lookup_df.select(join_key)), join_key, "anti"
        ).select(
            F.lit(problem).alias("problem"),
            F.col(key).alias("record_id"),
            missing_id.alias("missing_id"),
        )

    non_guest_orders = orders.dropna(subset="customer_id")
    orders_with_items = order_items.select("order_id").distinct()
    return union_all(
        [
            find_unmatched(
                "item_without_order", order_items, "item_id", "order_id", orders
            ),
            find_unmatched(
                "delivery_without_order",
                delivery_logs,
                "delivery_id",
                "order_id",
                orders,
            ),
            find_unmatched(
                "order_without_customer",
                non_guest_orders,
                "order_id",
                "customer_id",
                customers,
            ),
            find_unmatched(
                "order_without_items", orders, "order_id", "order_id", orders_with_items
            ),
        ]
    )


def reconcile_lines(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Total line items per day, bucketed by whether they count towards revenue and customer spend."""
    order_totals = order_items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("net_price").isNull()).alias("unpriced"),
        sum_of_amounts("net_price").alias("amount"),
    )
    order_lookup = orders.withColumn("order_found", F.lit(True))
    joined_df = order_totals.join(disable_broadcast(order_lookup), "order_id", "left")
    customer_lookup = customers.select(
        "customer_id", F.lit(True).alias("customer_found")
    )
    bucket = first_matching_label(
        {
            "no_order": F.col("order_found").isNull(),
            "not_delivered": ~has_status("delivered").eqNullSafe(True),
            "guest": F.col("customer_id").isNull(),
            "unknown_customer": F.col("customer_found").isNull(),
        },
        otherwise="customer",
    )
    return (
        skew_aware_join(
            joined_df, disable_broadcast(customer_lookup), "customer_id", "left"
        )
        .groupBy(utc_date("order_date").alias("order_date"), bucket.alias("bucket"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("unpriced").alias("unpriced_lines"),
            total("amount").alias("amount"),
        )
    )


def find_conflicts(orders: DataFrame, delivery_logs: DataFrame) -> DataFrame:
    """Return one row for each conflict between an order and its delivery attempts."""
    successes = F.col("successes")
    conflicts = all_matching_labels(
        {
            "no_success": has_status("delivered", "returned") & (successes == 0),
            "cancelled_but_delivered": has_status("cancelled") & (successes > 0),
            "delivered_twice": successes > 1,
            "pickup_before_order": F.col("first_pickup") < F.col("order_date"),
            "ends_before_pickup": F.col("ends_before_pickup"),
        }
    )
    return (
        orders.dropna(subset="order_id")
        .join(
            disable_broadcast(summarize_attempts_per_order(delivery_logs)),
            "order_id",
            "left",
        )
        .fillna(0, ["attempts", "successes"])
        .select(
            "order_id",
            F.explode(conflicts).alias("conflict"),
            "status",
            "attempts",
            successes,
        )
    )


def orphan_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish orphaned silver records, which joins would silently drop or fill with defaults.

    Returns one row per record and problem: a line item or delivery attempt with no matching order,
    an order with an unknown customer, or an order with no line items. Guest orders don't need a
    matching customer.
    """
    views = SilverViews(spark, data_dir)
    id_dfs = map(views.ids, (ORDER_ITEMS, DELIVERY_LOGS, CUSTOMERS))
    return publish(
        find_orphans(views.order_headers, *id_dfs), "orphan_records", out_dir
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily line item totals with revenue and customer spend.

    The ``guest``, ``unknown_customer`` and ``customer`` buckets sum to revenue; ``customer`` alone
    is customer spend. Line items in ``no_order`` and ``not_delivered`` count towards neither.
    """
    views = SilverViews(spark, data_dir)
    return reconcile_lines(views.order_items, views.order_headers, views.customers)


def order_delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose status or timestamp is inconsistent with their delivery log.

    Returns one row per order and conflict: the order is marked delivered or returned without a
    successful attempt, was cancelled but delivered, was delivered more than once, was picked up
    before it was placed, or has an attempt that ends before pickup.
    """
    views = SilverViews(spark, data_dir)
    return find_conflicts(views.order_headers, views.delivery_logs)
