"""Low-cost approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import ORDER_ITEMS
from larderlake.functions.columns import has_status
from larderlake.functions.times import utc_date, utc_month
from larderlake.operators.cumulative import assign_range_blocks, add_running_totals
from larderlake.operators.skew import heavy_hitters
from larderlake.plans.conform import filter_purchases
from larderlake.plans.views import SilverViews
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import publish

ACTIVITY_PERIODS = (1, 7, 28)

# Sketches with 2^14 slots have a standard error of about 0.8%.
_SKETCH_LG_K = 14
_RANK_ACCURACY = 2_000


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per city and day."""
    return (
        filter_purchases(orders)
        .groupBy("city", utc_date("order_date").alias("day"))
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers"))
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers over trailing windows per city and day."""
    age = F.col("age")
    day_offsets = F.sequence(F.lit(0), F.lit(max(ACTIVITY_PERIODS) - 1))

    def estimate_window(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(age < days, F.col("buyers")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return (
        sketches.withColumn("age", F.explode(day_offsets))
        .groupBy("city", F.date_add("day", age).alias("activity_date"))
        .agg(
            F.bool_or(age == 0).alias("has_orders"),
            *map(estimate_window, ACTIVITY_PERIODS),
        )
        .filter("has_orders")
        .drop("has_orders")
    )


def estimate_basket_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate delivered order total percentiles per city and month, within 0.05% rank error."""
    percents = (50, 90, 99)
    estimates = F.percentile_approx(
        "order_total", [p / 100 for p in percents], _RANK_ACCURACY
    )
    return (
        orders.filter(has_status("delivered") & F.col("order_total").isNotNull())
        .groupBy("city", utc_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[index].alias(f"p{p}_total")
                for index, p in enumerate(percents)
            ),
        )
    )


def estimate_audience_overlaps(delivered_lines: DataFrame) -> DataFrame:
    """Estimate buyer union and intersection sizes per category pair using theta sketches."""
    sketches = (
        delivered_lines.dropna(subset=["category", "customer_id"])
        .groupBy("category")
        .agg(F.theta_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers"))
        .withColumn("count", F.lit(1))
    )
    numbered = add_running_totals(
        assign_range_blocks(sketches, ["category"]), [], ["category"], ["count"]
    )
    # Generate each pair once with an equi-join on row number, avoiding a filtered cross join.
    left = numbered.filter("running_count < total_count").selectExpr(
        "category AS category_a",
        "buyers AS buyers_a",
        "explode(sequence(running_count + 1, total_count)) AS number",
    )
    right = numbered.selectExpr(
        "category AS category_b", "buyers AS buyers_b", "running_count AS number"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", _SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return left.join(right, "number").select(
        "category_a",
        "category_b",
        union_size.alias("either_buyers"),
        F.least(intersection_size, union_size).alias("shared_buyers"),
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate each city's 1-day, 7-day and 28-day active customers.

    Writes one sketch per city and day, then merges those sketches for the longer windows.
    """
    sketches = daily_buyer_sketches(SilverViews(spark, data_dir).order_headers)
    return estimate_active_buyers(publish(sketches, "daily_buyer_sketches", out_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 basket value per city and month.

    Each estimate is the total of a delivered order in that group, within 0.05% of the true rank.
    The order count is exact.
    """
    return estimate_basket_quantiles(SilverViews(spark, data_dir).orders)


def approx_heavy_products(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter products in the bronze order lines, to spot best sellers and skewed keys.

    Every product in at least ``min_share`` of the rows is reported, with a row count estimate
    accurate to within 0.035% of ``total_rows``. Duplicates and superseded versions are included.
    """
    return heavy_hitters(
        read_bronze(spark, data_dir, ORDER_ITEMS), "product_id", min_share
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap of each category pair, to size cross-selling audiences.

    Returns one row per pair of categories with delivered lines, counting customers who bought from
    either and from both. The input is scanned once to build one sketch per category.
    """
    return estimate_audience_overlaps(SilverViews(spark, data_dir).delivered_lines)
