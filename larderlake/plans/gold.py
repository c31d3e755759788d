"""Gold layer: the four business tables, fully refreshed from silver."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import CUSTOMERS, DELIVERY_LOGS, ORDER_ITEMS, ORDERS, Dataset
from larderlake.functions.columns import has_status
from larderlake.functions.money import TOTAL_TYPE, exact_ratio
from larderlake.functions.times import utc_date
from larderlake.operators.joins import (
    KeySet,
    disable_broadcast,
    skew_aware_join,
    union_all,
)
from larderlake.plans import silver
from larderlake.plans.controls import control_figures
from larderlake.plans.views import SilverViews
from larderlake.runtime import run_concurrently, short_lived_stages
from larderlake.sources.lake import Lake


def summarize_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue, order count and average basket of delivered orders per UTC day and city."""
    return (
        orders.filter(has_status("delivered"))
        .groupBy(utc_date("order_date").alias("order_date"), "city")
        .agg(
            F.sum("order_total").cast(TOTAL_TYPE).alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
        )
        .withColumn(
            "avg_basket_size",
            exact_ratio("total_revenue", "total_orders", 2).cast(TOTAL_TYPE),
        )
    )


def summarize_returns(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum returned and ordered units per product, name and category, across all order statuses."""
    return _aggregate_returns_per_product(_join_return_flags(order_items, orders))


def mark_stored_returns(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines that match an order, with an ``is_returned`` flag.

    Returned and missing orders are identified by order id first, so only their lines are shuffled.
    The inputs are scanned more than once and should be cheap to re-read.
    """
    non_returned_ids = orders.filter(~has_status("returned").eqNullSafe(True)).select(
        "order_id"
    )
    candidate_ids = (
        order_items.select("order_id")
        .distinct()
        .join(disable_broadcast(non_returned_ids), "order_id", "anti")
    )
    candidate_lines, remaining_lines = KeySet.stored(candidate_ids, "order_id").split(
        order_items
    )
    non_returned_lines = remaining_lines.withColumn("is_returned", F.lit(False))
    return _join_return_flags(candidate_lines, orders).unionByName(non_returned_lines)


def _join_return_flags(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    return_flags = orders.select(
        "order_id", has_status("returned").alias("is_returned")
    )
    return skew_aware_join(order_items, disable_broadcast(return_flags), "order_id")


def _aggregate_returns_per_product(flagged_lines: DataFrame) -> DataFrame:
    return_rate = exact_ratio("return_count", "total_sold_count", 4).cast("double")
    return (
        flagged_lines.groupBy("product_id", "product_name", "category")
        .agg(
            F.sum(F.when(F.col("is_returned"), F.col("qty")).otherwise(0)).alias(
                "return_count"
            ),
            F.sum("qty").alias("total_sold_count"),
        )
        .withColumn("return_rate", return_rate)
    )


def summarize_zones(delivery_logs: DataFrame) -> DataFrame:
    """Compute mean successful delivery time, failure rate and attempt count per zone."""
    # Sum as decimals so that the mean is deterministic regardless of task completion order.
    success_minutes = F.when(has_status("success"), F.col("delivery_duration_mins"))
    per_zone = delivery_logs.groupBy("zone").agg(
        F.sum(success_minutes.cast(TOTAL_TYPE)).alias("minutes"),
        F.count(success_minutes).alias("timed"),
        F.count_if(has_status("failed")).alias("failures"),
        F.count("delivery_id").alias("total_attempts"),
    )
    return per_zone.select(
        "zone",
        exact_ratio("minutes", "timed", 2)
        .cast("double")
        .alias("avg_delivery_time_mins"),
        exact_ratio("failures", "total_attempts", 4)
        .cast("double")
        .alias("failure_rate"),
        "total_attempts",
    )


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's lifetime spend. Unlike revenue, this excludes guest orders."""
    purchases = (
        orders.filter(has_status("delivered"))
        .groupBy("customer_id")
        .agg(
            F.sum("order_total").alias("spend"),
            F.count("order_id").alias("orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return customers.join(disable_broadcast(purchases), "customer_id", "left").select(
        *CUSTOMERS.columns,
        F.zeroifnull("spend").cast(TOTAL_TYPE).alias("total_spend"),
        F.zeroifnull("orders").alias("order_count"),
        "last_order_date",
    )


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its inputs, aggregation, reconciliation column and sort order."""

    name: str
    summarize: Callable[..., DataFrame]
    inputs: tuple[Dataset, ...]
    key: tuple[str, ...]
    control_column: str
    largest_first: bool = False

    def compute(self, read_silver: Callable[[Dataset], DataFrame]) -> DataFrame:
        return self.summarize(*map(read_silver, self.inputs))

    def in_report_order(self, df: DataFrame) -> DataFrame:
        """Sort rows for display. Files don't preserve order, so writes skip this shuffle."""
        ranking = [F.desc(self.control_column)] if self.largest_first else []
        return df.orderBy(*ranking, *self.key)


DAILY_REVENUE = GoldTable(
    name="daily_revenue_by_city",
    summarize=summarize_revenue,
    inputs=(ORDERS,),
    key=("order_date", "city"),
    control_column="total_revenue",
)
PRODUCT_RETURNS = GoldTable(
    name="product_return_summary",
    summarize=summarize_returns,
    inputs=(ORDER_ITEMS, ORDERS),
    key=("product_id", "product_name", "category"),
    control_column="return_count",
    largest_first=True,
)
ZONE_PERFORMANCE = GoldTable(
    name="delivery_zone_performance",
    summarize=summarize_zones,
    inputs=(DELIVERY_LOGS,),
    key=("zone",),
    control_column="total_attempts",
)
CUSTOMER_SUMMARY = GoldTable(
    name="customer_summary",
    summarize=summarize_customers,
    inputs=(CUSTOMERS, ORDERS),
    key=("customer_id",),
    control_column="total_spend",
    largest_first=True,
)
GOLD_TABLES = (DAILY_REVENUE, PRODUCT_RETURNS, ZONE_PERFORMANCE, CUSTOMER_SUMMARY)


def refresh_gold_table(lake: Lake, table: GoldTable, *, tag: str | None = None) -> int:
    """Overwrite one gold table from the stored silver tables and return its row count."""
    inputs = [silver.read(lake, dataset) for dataset in table.inputs]
    with short_lived_stages(lake.spark):
        if table is PRODUCT_RETURNS:
            summary = _aggregate_returns_per_product(mark_stored_returns(*inputs))
        else:
            summary = table.summarize(*inputs)
        return lake.gold(table.name).overwrite(summary, tag=tag)


def report(lake: Lake) -> DataFrame:
    """Return the row count and control total of each stored gold table."""
    return union_all(
        control_figures(table.name, lake.gold(table.name).read(), table.control_column)
        for table in GOLD_TABLES
    )


def build_gold(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build silver, refresh all four gold tables from it, and report their control totals.

    Returns one row per table, with the sum of its revenue, returned units, attempts or spend. Spend
    differs from revenue because it excludes orders from guests and unknown customers.
    """
    lake = silver.build_silver_lake(spark, data_dir, out_dir)
    run_concurrently(spark, lambda table: refresh_gold_table(lake, table), GOLD_TABLES)
    return report(lake)


def daily_revenue_by_city(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return revenue, order count and average basket size per day and city.

    Includes only orders whose current status is delivered, guest orders among them. Days are in
    UTC, and a null day or city forms its own group. Sorted by day and city.
    """
    return _publish_gold_table(spark, data_dir, DAILY_REVENUE, out_dir)


def product_return_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return each product's returned units and return rate, most returned first.

    The rate is the units on returned orders divided by the units on orders of any status. A product
    that was renamed or recategorized has one row per combination of name and category.
    """
    return _publish_gold_table(spark, data_dir, PRODUCT_RETURNS, out_dir)


def delivery_zone_performance(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return each zone's mean delivery time, failure rate and attempt count.

    The mean covers successful attempts only; the failure rate covers all attempts. Sorted by zone.
    """
    return _publish_gold_table(spark, data_dir, ZONE_PERFORMANCE, out_dir)


def customer_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return each customer's lifetime spend and last order date, highest spend first.

    Only delivered orders count. A customer with none has a spend of 0.00 and a null last order
    date. Email and phone stay masked.
    """
    return _publish_gold_table(spark, data_dir, CUSTOMER_SUMMARY, out_dir)


def _publish_gold_table(
    spark: SparkSession, data_dir: str, table: GoldTable, out_dir: str | None
) -> DataFrame:
    target = Lake.for_output(spark, out_dir).gold(table.name)
    target.overwrite(table.compute(SilverViews(spark, data_dir).of))
    return table.in_report_order(target.read())
