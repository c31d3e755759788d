"""Product analytics derived from order lines: names, prices, best sellers and repeat purchases.

Order lines can be heavily skewed toward one product, so every report aggregates before it ranks
or compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.functions.columns import first_matching_label
from larderlake.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    to_cents,
    from_cents,
    ratio,
    total,
)
from larderlake.functions.times import utc_date, utc_week
from larderlake.operators.cumulative import (
    cumulative_histogram,
    assign_range_blocks,
    median,
    percentile,
    add_running_totals,
)
from larderlake.operators.joins import (
    join_null_safe,
    disable_broadcast,
    skew_aware_join,
)
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize
from larderlake.sources.lake import publish


def build_product_dimension(order_items: DataFrame) -> DataFrame:
    """Return one row per product with its most common name and category and its median price."""
    variants = materialize(
        order_items.dropna(subset="product_id")
        .groupBy(
            "product_id",
            "product_name",
            "category",
            to_cents("unit_price").alias("value"),
        )
        .count()
    )

    def count_lines_by(column: str) -> DataFrame:
        return variants.groupBy("product_id", column).agg(F.sum("count").alias("count"))

    def most_common(column: str) -> Column:
        return F.min_by(
            column, F.struct(F.isnull(column), -F.col("count"), column)
        ).alias(column)

    names = (
        count_lines_by("product_name")
        .groupBy("product_id")
        .agg(
            most_common("product_name"),
            F.count("product_name").alias("name_count"),
            F.sum("count").alias("line_count"),
        )
    )
    categories = (
        count_lines_by("category")
        .groupBy("product_id")
        .agg(most_common("category"), F.count("category").alias("category_count"))
    )
    prices = (
        cumulative_histogram(count_lines_by("value").dropna(), ["product_id"])
        .groupBy("product_id")
        .agg(from_cents(percentile(50)).cast(AMOUNT_TYPE).alias("median_price"))
    )
    return (
        names.join(categories, "product_id")
        .join(prices, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "name_count",
            "category_count",
            "line_count",
            "median_price",
        )
    )


def price_periods(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Collapse each product's most common daily price into periods of constant price."""
    order_dates = orders.select(
        "order_id", utc_date("order_date").alias("day")
    ).dropna()
    priced_lines = order_items.filter(
        F.col("product_id").isNotNull() & (F.col("unit_price") > 0)
    )
    daily_prices = (
        skew_aware_join(priced_lines, disable_broadcast(order_dates), "order_id")
        .groupBy("product_id", "day", "unit_price")
        .count()
        .groupBy("product_id", "day")
        .agg(
            F.min_by("unit_price", F.struct(-F.col("count"), "unit_price")).alias(
                "unit_price"
            ),
            F.sum("count").alias("lines"),
        )
    )
    window = Window.partitionBy("product_id").orderBy("day")
    previous_price = F.nullif(F.lag("unit_price").over(window), F.col("unit_price"))
    return (
        daily_prices.withColumn("previous_price", previous_price)
        .withColumn("period", F.count("previous_price").over(window))
        .groupBy("product_id", "period")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("unit_price").alias("unit_price"),
            F.max("previous_price").alias("previous_price"),
            F.sum("lines").alias("line_count"),
        )
        .drop("period")
    )


def weekly_best_sellers(delivered_lines: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products by revenue per week and city, with their revenue share."""
    group_keys = ["week_start", "city"]
    sales = (
        delivered_lines.withColumn("week_start", utc_week("order_date"))
        .dropna(subset=["product_id", "week_start"])
        .groupBy(*group_keys, "product_id")
        .agg(
            total("net_price").alias("revenue"),
            F.zeroifnull(F.sum("qty")).alias("units"),
        )
    )
    sales = materialize(sales)
    window = Window.partitionBy(*group_keys).orderBy(F.desc("revenue"), "product_id")
    ranked = sales.withColumn("sales_rank", F.row_number().over(window))
    top_products = ranked.filter(F.col("sales_rank") <= top)
    market_totals = sales.groupBy(*group_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return join_null_safe(top_products, market_totals, group_keys).select(
        *group_keys,
        "sales_rank",
        "product_id",
        "revenue",
        "units",
        ratio("revenue", "market_revenue").alias("revenue_share"),
    )


def classify_by_revenue(
    delivered_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by preceding cumulative share."""
    sort_keys = [F.desc("revenue"), "product_id"]
    products = (
        delivered_lines.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.sum("net_price").cast(TOTAL_TYPE).alias("revenue"),
            F.lit(1).alias("products"),
        )
        .filter("revenue > 0")
    )
    blocks = assign_range_blocks(products, sort_keys)
    ranked = add_running_totals(blocks, [], sort_keys, ["products", "revenue"])
    prior_revenue = F.col("running_revenue") - F.col("revenue")
    total_revenue = F.col("total_revenue")
    abc_class = first_matching_label(
        {
            "A": prior_revenue * 100 < total_revenue * a_percent,
            "B": prior_revenue * 100 < total_revenue * b_percent,
        },
        "C",
    )
    return ranked.select(
        "product_id",
        "revenue",
        F.col("running_products").alias("sales_rank"),
        ratio("running_revenue", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def sales_by_discount(delivered_lines: DataFrame) -> DataFrame:
    """Aggregate line count, units, revenue and discount per category and discount band."""
    discount_pct = F.col("discount_pct")
    band = first_matching_label(
        {
            "invalid": discount_pct.isNull() | ~discount_pct.between(0, 100),
            "none": discount_pct == 0,
            "low": discount_pct <= 10,
            "medium": discount_pct <= 25,
        },
        otherwise="high",
    )
    band_sales = delivered_lines.groupBy("category", band.alias("band")).agg(
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum("qty")).alias("units"),
        total("net_price").alias("revenue"),
        total("discount_amount").alias("discount"),
        F.avg("qty").alias("avg_qty"),
    )
    category_revenue = F.sum("revenue").over(Window.partitionBy("category"))
    return band_sales.withColumn("revenue_share", ratio("revenue", category_revenue))


def compute_reorder_metrics(delivered_lines: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers and the median gap between purchase dates per product."""
    window = Window.partitionBy("product_id", "customer_id").orderBy("day")
    gap_counts = materialize(
        delivered_lines.select(
            "product_id", "customer_id", utc_date("order_date").alias("day")
        )
        .dropna()
        .distinct()
        .select(
            "product_id",
            F.datediff("day", F.lag("day").over(window)).alias("value"),
            F.row_number().over(window).alias("purchase_no"),
        )
        .groupBy("product_id", "value")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("purchase_no") == 1).alias("buyers"),
            F.count_if(F.col("purchase_no") == 2).alias("repeat_buyers"),
        )
    )
    median_gaps = (
        cumulative_histogram(gap_counts.dropna(subset="value"), ["product_id"])
        .groupBy("product_id")
        .agg(median().alias("median_gap_days"))
    )
    return (
        gap_counts.groupBy("product_id")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum("repeat_buyers").alias("repeat_buyers"),
        )
        .withColumn("reorder_rate", ratio("repeat_buyers", "buyers"))
        .join(median_gaps, "product_id", "left")
    )


def product_dimension(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension, resolving renames and misspellings to canonical values.

    Each product gets its most common name and category, with ties broken by the smallest value. The
    table also includes the number of variants of each and the lower median unit price.
    """
    products = build_product_dimension(SilverViews(spark, data_dir).order_items)
    return publish(products, "product_dimension", out_dir)


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's list price history from its order lines.

    Each day uses its most common price, with ties broken by the lowest. Returns one row per period
    of constant price, along with the previous price; days without sales don't end a period.
    """
    views = SilverViews(spark, data_dir)
    return price_periods(views.order_items, views.order_headers)


def top_products_by_city_week(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Report the top products by revenue per city and week, with their revenue share.

    Weeks start on Monday in UTC, and only delivered orders are included. Ties are broken by product
    id. The share is relative to all products in that city and week, not only the ``top`` ones.
    """
    return weekly_best_sellers(SilverViews(spark, data_dir).delivered_lines, top)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis: class A covers the first 80% of revenue, B the next 15%, C the rest.

    Returns one row per product with positive revenue from delivered orders. The class is based on
    the cumulative share of higher-ranked products, so the best seller is always class A.
    """
    return classify_by_revenue(SilverViews(spark, data_dir).delivered_lines)


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and discount cost per category and discount band.

    Delivered order lines fall into the bands ``none``, ``low`` up to 10%, ``medium`` up to 25%,
    ``high`` up to 100%, and ``invalid``. ``revenue_share`` is the band's share of category revenue.
    """
    return sales_by_discount(SilverViews(spark, data_dir).delivered_lines)


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's reorder rate and median days between purchases.

    Purchases come from known customers' delivered orders, deduplicated by product, customer and
    day. The gap is the exact median of days between successive purchases, pooled across customers.
    """
    return compute_reorder_metrics(SilverViews(spark, data_dir).delivered_products)
