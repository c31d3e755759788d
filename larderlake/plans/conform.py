"""Bronze-to-silver transformations: deduplication, type casting, masking and enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderlake.datasets import CUSTOMERS, DELIVERY_LOGS, ORDER_ITEMS, ORDERS, Dataset
from larderlake.functions.columns import empty_to_null, has_status
from larderlake.functions.money import (
    PERCENTAGE_DIGITS,
    discount_amount,
    net_price,
    sum_of_amounts,
    to_amount,
    double_to_decimal,
)
from larderlake.functions.privacy import mask
from larderlake.functions.times import minutes_between, parse_date, parse_timestamp
from larderlake.operators.dedup import deduplicate_by_key
from larderlake.operators.joins import disable_broadcast, skew_aware_join

RAW_VALUES = "_sent"
ORDER_TOTALS = ("order_total", "total_discount")


def preserve_raw_values(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Copy the raw values of converted columns into the ``_sent`` struct, which conforming keeps.

    Silver stores this struct to break ties with a late-arriving version from the same source file.
    """
    return bronze.withColumn(RAW_VALUES, F.struct(*dataset.converted))


def get_latest_versions(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest raw row for each business key."""
    latest = deduplicate_by_key(bronze.drop(RAW_VALUES), [dataset.key], dataset.columns)
    # Rebuild the struct after deduplication to avoid shuffling two copies of the raw values.
    return (
        preserve_raw_values(latest, dataset) if RAW_VALUES in bronze.columns else latest
    )


def conform_customers(bronze: DataFrame, salt: str = "") -> DataFrame:
    """Deduplicate customers, mask email and phone, and parse the registration date."""
    return get_latest_versions(bronze, CUSTOMERS).withColumns(
        {
            "email": mask("email", salt),
            "phone": mask("phone", salt),
            "registered_on": parse_date("registered_on"),
            "loyalty_points": F.col("loyalty_points").try_cast("int"),
        }
    )


def conform_order_items(bronze: DataFrame) -> DataFrame:
    """Deduplicate order lines and compute their net price and discount."""
    return price_lines(get_latest_versions(bronze, ORDER_ITEMS))


def price_lines(raw_lines: DataFrame) -> DataFrame:
    """Cast price and discount percentage to two-place decimals; add exact net price and discount."""
    qty = F.col("qty")
    unit_price = F.col("unit_price")
    discount_pct = F.col("discount_pct")
    typed = raw_lines.withColumns(
        {
            "qty": qty.try_cast("int"),
            "unit_price": double_to_decimal(unit_price),
            "discount_pct": double_to_decimal(discount_pct, PERCENTAGE_DIGITS),
        }
    )
    return typed.withColumns(
        {
            "net_price": net_price(qty, unit_price, discount_pct),
            "discount_amount": discount_amount(qty, unit_price, discount_pct),
        }
    )


def conform_order_headers(bronze: DataFrame) -> DataFrame:
    """Return one row per order, without totals. Guest orders have a null ``customer_id``."""
    return get_latest_versions(bronze, ORDERS).withColumns(
        {
            "customer_id": empty_to_null("customer_id"),
            "order_date": parse_timestamp("order_date"),
        }
    )


def aggregate_line_totals(order_items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the net price and discount of silver order lines per order."""
    return order_items.groupBy("order_id").agg(
        sum_of_amounts("net_price").alias("order_total"),
        sum_of_amounts("discount_amount").alias("total_discount"),
        *extra_aggs,
    )


def attach_totals(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Join totals to order headers. Totals are 0.00 for orders with no lines, null on overflow."""
    return headers.join(disable_broadcast(totals), "order_id", "left").withColumns(
        {name: to_amount(F.zeroifnull(name)) for name in ORDER_TOTALS}
    )


def conform_orders(bronze: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return one row per order, with the totals of its silver lines.

    Lines are aggregated before the join, so even a very large order is a single row. Both sides
    are already partitioned by order, so the join adds no shuffle.
    """
    return attach_totals(
        conform_order_headers(bronze), aggregate_line_totals(order_items)
    )


def conform_delivery_logs(bronze: DataFrame) -> DataFrame:
    """Deduplicate delivery attempts, add durations and flag those not known to be complete."""
    return time_attempts(get_latest_versions(bronze, DELIVERY_LOGS))


def time_attempts(raw_attempts: DataFrame) -> DataFrame:
    """Parse delivery attempt timestamps and add the duration and ``is_incomplete`` flag."""
    pickup_time = F.col("pickup_time")
    delivery_time = F.col("delivery_time")
    typed = raw_attempts.withColumns(
        {
            "pickup_time": parse_timestamp(pickup_time, seconds_optional=True),
            "delivery_time": parse_timestamp(delivery_time, seconds_optional=True),
            "distance_km": double_to_decimal("distance_km"),
        }
    )
    is_incomplete = (
        pickup_time.isNull() | delivery_time.isNull() | ~has_status("success")
    )
    return typed.withColumns(
        {
            "delivery_duration_mins": minutes_between(pickup_time, delivery_time),
            "is_incomplete": is_incomplete.eqNullSafe(True),
        }
    )


# Transformations that don't depend on another dataset. Orders are conformed without their totals.
STANDALONE_CONFORMERS = {
    ORDERS: conform_order_headers,
    ORDER_ITEMS: conform_order_items,
    DELIVERY_LOGS: conform_delivery_logs,
    CUSTOMERS: conform_customers,
}


def summarize_attempts_per_order(delivery_logs: DataFrame) -> DataFrame:
    """Aggregate delivery attempt counts, outcomes and earliest timestamps per order."""
    is_success = has_status("success")
    return delivery_logs.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_success).alias("successes"),
        F.count_if(has_status("failed")).alias("failed_attempts"),
        F.min("pickup_time").alias("first_pickup"),
        F.min(F.when(is_success, F.col("delivery_time"))).alias("delivered_at"),
        F.bool_or(F.col("delivery_time") < F.col("pickup_time")).alias(
            "ends_before_pickup"
        ),
    )


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a non-null ``customer_id`` and ``order_date``."""
    return orders.filter(has_status("delivered")).dropna(
        subset=["customer_id", "order_date"]
    )


def delivered_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of delivered orders, enriched with the order's customer, time and city."""
    delivered = orders.filter(has_status("delivered"))
    order_attributes = delivered.select("order_id", "customer_id", "order_date", "city")
    return skew_aware_join(order_items, disable_broadcast(order_attributes), "order_id")
