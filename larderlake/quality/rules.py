"""Data quality rules for the silver layer, which stores any parseable value, even if implausible."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import CUSTOMERS, DELIVERY_LOGS, ORDER_ITEMS, ORDERS
from larderlake.functions.money import ratio
from larderlake.operators.joins import union_all
from larderlake.plans.views import SilverViews
from larderlake.quality.findings import with_table_name

# SQL predicates that a valid row satisfies. A rule that evaluates to null is skipped for that row.
RULES = {
    ORDERS: {
        "has_time": "order_date IS NOT NULL",
        "known_status": "status IN ('delivered', 'returned', 'cancelled', 'pending')",
        "placed_in_the_year_before_its_load": (
            "unix_date(_ingested_date) - floor(unix_seconds(order_date) / 86400) BETWEEN 0 AND 365"
        ),
    },
    ORDER_ITEMS: {
        "has_amount": "net_price IS NOT NULL",
        "positive_quantity": "qty > 0",
        "positive_price": "unit_price > 0",
        "discount_within_0_and_100": "discount_pct BETWEEN 0 AND 100",
    },
    DELIVERY_LOGS: {
        "known_status": "status IN ('success', 'failed', 'in_transit')",
        "success_has_both_times": "if(status = 'success', NOT is_incomplete, NULL)",
        "takes_up_to_4_hours": "delivery_duration_mins BETWEEN 0 AND 240",
        "covers_up_to_100_km": "distance_km > 0 AND distance_km <= 100",
    },
    CUSTOMERS: {
        "contact_data_masked": "email RLIKE '^[0-9a-f]{64}$' AND phone RLIKE '^[0-9a-f]{64}$'",
        "registered_by_its_load": "registered_on <= _ingested_date",
        "points_within_0_and_a_million": "loyalty_points BETWEEN 0 AND 1000000",
    },
}


def check_rules(df: DataFrame, key: str, rules: Mapping[str, str]) -> DataFrame:
    """Count violations of all rules in a single pass over ``df``, returning one row per rule."""
    conditions = {name: F.expr(condition) for name, condition in rules.items()}
    rule_results = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(condition).alias("checked_rows"),
            F.count_if(~condition).alias("violations"),
            F.min(F.when(~condition, F.col(key))).alias("example_id"),
        )
        for name, condition in conditions.items()
    ]
    return df.agg(F.array(rule_results).alias("outcomes")).select(F.inline("outcomes"))


def silver_rule_checks(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Check silver for implausible values, such as negative quantities or day-long deliveries.

    Returns one row per table and rule with the checked row count, the violation count and the
    smallest violating id. A rule has ``passed`` if its violation rate is at most ``tolerance``.
    """
    views = SilverViews(spark, data_dir)
    report = union_all(
        with_table_name(
            dataset.name, check_rules(views.of(dataset), dataset.key, rules)
        )
        for dataset, rules in RULES.items()
    )
    rate = F.zeroifnull(ratio("violations", "checked_rows"))
    return report.withColumns({"violation_share": rate, "passed": rate <= tolerance})
