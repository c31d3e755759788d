"""Change history and point-in-time snapshots, rebuilt from the record versions kept in bronze.

All windows here run over one row per key and load date, so their size is bounded by the number of
load dates, no matter how often a record is resent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from larderlake.datasets import CUSTOMERS, LOAD_DATE, ORDER_ITEMS, ORDERS, Dataset
from larderlake.functions.money import TOTAL_TYPE, sum_of_amounts, to_amount
from larderlake.functions.privacy import mask
from larderlake.functions.times import parse_timestamp, utc_date
from larderlake.operators.dedup import deduplicate_by_key
from larderlake.operators.joins import (
    join_null_safe,
    disable_broadcast,
    skew_aware_join,
)
from larderlake.plans.conform import ORDER_TOTALS, price_lines
from larderlake.plans.views import SilverViews
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import publish


def get_daily_versions(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate bronze to one raw row per key and load date."""
    return deduplicate_by_key(bronze, [dataset.key, LOAD_DATE], dataset.columns)


def detect_changes(
    bronze: DataFrame, dataset: Dataset, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each non-null key's first load and every load that changes any of ``tracked_cols``."""
    state = F.struct(*tracked_cols)
    return (
        get_daily_versions(bronze.filter(F.col(dataset.key).isNotNull()), dataset)
        .withColumn(
            "unchanged",
            state.eqNullSafe(F.lag(state).over(_load_order_window(dataset))),
        )
        .filter(~F.col("unchanged"))
        .select(dataset.key, LOAD_DATE, *tracked_cols)
    )


def build_customer_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name, contact details and city."""
    valid_to = F.lead(LOAD_DATE).over(_load_order_window(CUSTOMERS))
    return detect_changes(bronze, CUSTOMERS, ["name", "email", "phone", "city"]).select(
        "customer_id",
        F.row_number().over(_load_order_window(CUSTOMERS)).alias("version_no"),
        "name",
        mask("email").alias("email"),
        mask("phone").alias("phone"),
        "city",
        F.col(LOAD_DATE).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def customer_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity period and masked contact details.

    ``valid_to`` is exclusive, and null for the current version.
    """
    versions = build_customer_history(read_bronze(spark, data_dir, CUSTOMERS))
    return publish(versions, "customer_history", out_dir)


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's version and home city as of the order date.

    A later version is never used for an earlier order. Version and home city are null for guests,
    unknown customers, and orders placed before their customer was first loaded.
    """
    views = SilverViews(spark, data_dir)
    versions = build_customer_history(views.bronze(CUSTOMERS)).selectExpr(
        "customer_id", "version_no", "city AS home_city", "valid_from", "valid_to"
    )
    as_of_condition = F.expr(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    orders = views.orders.select(
        "order_id", "customer_id", "order_date", "city", "order_total"
    )
    dated_orders = orders.withColumn("day", utc_date("order_date"))
    joined = skew_aware_join(
        dated_orders,
        disable_broadcast(versions),
        "customer_id",
        "left",
        also=as_of_condition,
    )
    return joined.select(*orders.columns, "version_no", "home_city")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions between loads and measure how many days they take.

    Returns one row per observed pair of statuses. Wait time is measured from the order's previous
    status change, or from its first load if there is none. Changes within one load are ignored.
    """
    load_window = _load_order_window(ORDERS)
    return (
        detect_changes(read_bronze(spark, data_dir, ORDERS), ORDERS, ["status"])
        .select(
            "order_id",
            F.lag("status").over(load_window).alias("from_status"),
            F.col("status").alias("to_status"),
            F.datediff(LOAD_DATE, F.lag(LOAD_DATE).over(load_window)).alias(
                "wait_days"
            ),
        )
        .filter(F.col("wait_days").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg("wait_days").alias("avg_wait_days"),
            F.max("wait_days").alias("max_wait_days"),
        )
    )


def orders_as_of_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2024, 2, 15),
    out_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot of the silver orders after the ``as_of`` load, for an audit or rollback.

    ``changed_since`` flags orders whose current values differ; an identical resend is not a change.
    """
    historical = SilverViews(spark, data_dir, F.col(LOAD_DATE) <= as_of).orders
    value_cols = [*ORDERS.columns[1:], *ORDER_TOTALS]
    current = SilverViews(spark, data_dir).orders.select(
        "order_id", F.struct(*value_cols).alias("today")
    )
    snapshot = join_null_safe(
        historical, disable_broadcast(current), ["order_id"]
    ).select(
        *historical.columns,
        (F.struct(*value_cols) != F.col("today")).alias("changed_since"),
    )
    return publish(snapshot, f"orders_as_of_{as_of:%Y%m%d}", out_dir)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each load changed the reported revenue and order count per day and city.

    Rebuilding the report for every load would cost O(loads * rows). Instead, this sums signed
    entries: each order state is added on the load that introduces it and subtracted on the load
    that supersedes it.
    """
    states = _build_order_states(
        read_bronze(spark, data_dir, ORDERS), read_bronze(spark, data_dir, ORDER_ITEMS)
    )
    revenue = F.zeroifnull(to_amount("order_total"))
    return (
        _to_signed_entries(states.filter("header.status = 'delivered'"))
        .groupBy("load_date", "header.order_date", "header.city")
        .agg(
            F.sum(F.col("sign") * revenue).cast(TOTAL_TYPE).alias("revenue_change"),
            F.sum("sign").alias("orders_change"),
        )
        .filter("revenue_change != 0 OR orders_change != 0")
    )


def _build_order_states(bronze_orders: DataFrame, bronze_items: DataFrame) -> DataFrame:
    """Return each order's header and total after every load that affects the order or its lines."""
    lines = price_lines(get_daily_versions(bronze_items, ORDER_ITEMS)).withColumn(
        "next_load", F.lead(LOAD_DATE).over(_load_order_window(ORDER_ITEMS))
    )
    line_entries = _to_signed_entries(lines).selectExpr(
        "order_id", f"load_date AS {LOAD_DATE}", "sign * net_price AS amount"
    )
    order_date = utc_date(parse_timestamp("order_date")).alias("order_date")
    headers = get_daily_versions(bronze_orders, ORDERS).select(
        "order_id", LOAD_DATE, F.struct(order_date, "city", "status").alias("header")
    )
    amount_deltas = line_entries.groupBy("order_id", LOAD_DATE).agg(
        sum_of_amounts("amount").alias("amount")
    )
    load_window = _load_order_window(ORDERS)
    return (
        headers.dropna(subset="order_id")
        .join(amount_deltas.dropna(subset="order_id"), ["order_id", LOAD_DATE], "full")
        .select(
            LOAD_DATE,
            F.lead(LOAD_DATE).over(load_window).alias("next_load"),
            F.last("header", ignorenulls=True).over(load_window).alias("header"),
            F.sum("amount").over(load_window).alias("order_total"),
        )
    )


def _to_signed_entries(states: DataFrame) -> DataFrame:
    """Emit each state with ``sign`` 1 on its own load and -1 on the superseding load, if any."""
    stack_expr = f"stack(2, {LOAD_DATE}, 1, next_load, -1) AS (load_date, sign)"
    return states.selectExpr("*", stack_expr).filter(F.col("load_date").isNotNull())


def _load_order_window(dataset: Dataset) -> WindowSpec:
    return Window.partitionBy(dataset.key).orderBy(LOAD_DATE)
