"""Customer value analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.functions.money import to_cents, ratio, total
from larderlake.functions.privacy import mask
from larderlake.functions.times import utc_date, utc_month
from larderlake.operators.components import connected_components, link_nodes_by_value
from larderlake.operators.cumulative import cumulative_histogram, percentile
from larderlake.operators.joins import disable_broadcast, skew_aware_join
from larderlake.plans.conform import filter_purchases
from larderlake.plans.gold import summarize_customers
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize

SCORING_DATE = date(2024, 3, 25)


def build_rfm_profiles(orders: DataFrame, today: date) -> DataFrame:
    """Compute days since last purchase, order count and total spend for each buyer."""
    return (
        filter_purchases(orders)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), utc_date(F.max("order_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            total("order_total").alias("total_spend"),
        )
    )


def add_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add a quintile score from 1 (worst) to 5 (best) for each RFM metric.

    A score is 1 plus the number of exact quintile boundaries below the buyer's value. Comparing
    each buyer against the twelve boundaries avoids ranking all buyers three times.
    """
    profiles = materialize(profiles)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": to_cents("total_spend"),
    }
    counts = (
        profiles.withColumns(metrics)
        .unpivot([], list(metrics), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    quintiles = F.array(*(percentile(percent) for percent in (20, 40, 60, 80)))
    histogram = cumulative_histogram(counts, ["score"])
    boundaries = dict(histogram.groupBy("score").agg(quintiles).collect())
    return profiles.withColumns(
        {
            name: sum(
                ((metric > bound).cast("int") for bound in boundaries.get(name, ())),
                F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def compute_cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and revenue per monthly sign-up cohort and months since sign-up."""
    cohort_month = F.trunc("registered_on", "month").alias("cohort_month")
    cohort_members = customers.select("customer_id", cohort_month).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    activity = (
        filter_purchases(orders)
        .groupBy("customer_id", utc_month("order_date").alias("order_month"))
        .agg(F.sum("order_total").alias("spend"))
        .join(disable_broadcast(cohort_members), "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
    )
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "revenue",
        ratio(running_revenue, "cohort_size").alias("value_per_customer"),
    )


def group_linked_accounts(customer_summary: DataFrame) -> DataFrame:
    """Assign each account to a connected component of accounts linked by email or phone."""
    accounts = customer_summary.dropna(subset="customer_id")
    accounts = materialize(
        accounts.select("customer_id", "email", "phone", "total_spend")
    )
    contacts = (
        accounts.unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .filter(F.col("contact") != mask(F.lit("")))
        .select(
            F.col("customer_id").alias("node"),
            F.concat("contact", "kind").alias("value"),
        )
    )
    components = connected_components(link_nodes_by_value(contacts)).toDF(
        "customer_id", "root"
    )
    labelled = accounts.join(
        disable_broadcast(components), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("root", "customer_id").alias("group_id"),
        "total_spend",
    )
    groups = labelled.groupBy("group_id").agg(
        F.count("*").alias("group_size"), total("total_spend").alias("group_spend")
    )
    return skew_aware_join(labelled, groups, "group_id").select(
        "customer_id", *groups.columns
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, *, today: date = SCORING_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend; ties get the same score.

    Only delivered orders are included, and recency is measured as of ``today``. Each score
    increases by one for every full 20% of buyers who rank strictly lower.
    """
    return add_rfm_scores(
        build_rfm_profiles(SilverViews(spark, data_dir).orders, today)
    )


def cohort_retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and cumulative spend per customer for each monthly sign-up cohort.

    Returns one row per cohort and calendar month with delivered orders, from sign-up onward.
    ``retention`` and ``value_per_customer`` are relative to the whole cohort, including non-buyers.
    """
    views = SilverViews(spark, data_dir)
    return compute_cohort_activity(views.customers, views.orders)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or phone, and report each group's spend.

    Links are transitive, and the group id is the smallest customer id in the group. Only masked
    values are compared; null and empty values never match.
    """
    views = SilverViews(spark, data_dir)
    return group_linked_accounts(summarize_customers(views.customers, views.orders))
