"""Revenue analytics: a sales cube, trends and anomaly detection.

The windows here run over the daily revenue table, which has one row per city and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.functions.money import TOTAL_TYPE, to_cents, from_cents, ratio
from larderlake.functions.times import utc_month
from larderlake.plans.conform import delivered_lines
from larderlake.plans.gold import summarize_revenue
from larderlake.plans.views import SilverViews


def build_sales_cube(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate revenue, discount, orders and customers over a cube of month, city and category.

    A plain cube with two distinct counts would expand each line item into 24 rows. Since an order
    has a single month and city, its items are pre-aggregated per category and overall instead.
    Order counts are then additive, and only customers need deduplication.
    """
    cents_columns = {
        "revenue": to_cents("net_price"),
        "discount": to_cents("discount_amount"),
    }
    amount_sums = [F.sum(name).alias(name) for name in cents_columns]
    per_order = (
        order_items.withColumns(cents_columns)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(F.grouping("category").alias("all_categories"), *amount_sums)
    )
    sales = delivered_lines(per_order, orders).withColumn(
        "order_month", utc_month("order_date")
    )

    base_keys = ["all_categories", "category", "customer_id"]
    dim_sets = [["order_month", "city"], ["order_month"], ["city"], []]
    rollup_level = (
        4 * F.grouping("order_month") + 2 * F.grouping("city") + F.col("all_categories")
    )
    per_customer = sales.groupingSets(
        [base_keys + dims for dims in dim_sets], *base_keys, *dim_sets[0]
    ).agg(
        rollup_level.alias("rollup_level"), F.count("*").alias("orders"), *amount_sums
    )
    return per_customer.groupBy("rollup_level", "order_month", "city", "category").agg(
        *(
            from_cents(F.zeroifnull(F.sum(name))).cast(TOTAL_TYPE).alias(name)
            for name in cents_columns
        ),
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
    )


def with_trend(daily_revenue: DataFrame) -> DataFrame:
    """Compute 7-day and month-to-date revenue and week-over-week growth, dropping null dates."""
    city_window = Window.partitionBy("city").orderBy(F.unix_date("order_date"))
    month_window = Window.partitionBy("city", F.trunc("order_date", "month")).orderBy(
        "order_date"
    )
    current_week = F.sum("revenue").over(city_window.rangeBetween(-6, 0))
    previous_week = F.sum("revenue").over(city_window.rangeBetween(-13, -7))
    return (
        daily_revenue.dropna(subset="order_date")
        .select(
            "order_date",
            "city",
            F.zeroifnull("total_revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
        .withColumns(
            {
                "revenue_7d": current_week.cast(TOTAL_TYPE),
                "revenue_month": F.sum("revenue").over(month_window).cast(TOTAL_TYPE),
                "growth_7d": ratio(current_week, previous_week) - 1,
            }
        )
    )


def with_anomaly_scores(daily_revenue: DataFrame, threshold: float) -> DataFrame:
    """Score daily revenue in median absolute deviations from its city and weekday median."""
    weekday_window = Window.partitionBy("city", F.weekday("order_date"))
    # Medians of integer cents are exact in floating point, so a zero spread is exactly zero.
    revenue_cents = to_cents("total_revenue")
    deviation = revenue_cents - F.col("usual")
    score = ratio(deviation, "spread")
    return (
        daily_revenue.dropna(subset=["order_date", "total_revenue"])
        .withColumn("usual", F.median(revenue_cents).over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .select(
            "order_date",
            "city",
            "total_revenue",
            (F.col("usual") / 100).alias("usual_revenue"),
            (F.col("spread") / 100).alias("spread"),
            score.alias("score"),
            (F.abs(score) > threshold).eqNullSafe(True).alias("is_anomaly"),
        )
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and distinct customers by month, city and category, with subtotals.

    ``rollup_level`` is a bitmask that distinguishes subtotals from nulls in the data: it adds 4 if
    the month is rolled up, 2 for the city and 1 for the category.
    """
    views = SilverViews(spark, data_dir)
    return build_sales_cube(views.order_items, views.order_headers)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per city with rolling 7-day and month-to-date totals and weekly growth.

    Windows span calendar days, so a day without sales counts as 0 but has no row. ``growth_7d``
    compares the last 7 days with the previous 7, and is null if the earlier period had no revenue.
    """
    return with_trend(summarize_revenue(SilverViews(spark, data_dir).orders))


def revenue_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Flag the days on which a city's revenue is an outlier for that weekday.

    ``usual_revenue`` is the median for the city and weekday, and ``spread`` is the median absolute
    deviation (MAD). Using medians keeps outliers from masking each other. A day is an anomaly if
    it is more than ``threshold`` MADs from the median.
    """
    return with_anomaly_scores(
        summarize_revenue(SilverViews(spark, data_dir).orders), threshold
    )
