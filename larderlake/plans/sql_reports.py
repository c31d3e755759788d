"""The gold tables as plain Spark SQL, for analysts who work in a SQL editor.

Each file in ``sql/`` is a standalone query over the views ``silver_orders``,
``silver_order_items``, ``silver_delivery_logs`` and ``silver_customers``, and returns the same rows
and column types as its gold table.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from larderlake.datasets import DATASETS, Dataset
from larderlake.plans import gold
from larderlake.plans.views import SilverViews


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    datasets: Iterable[Dataset] = DATASETS,
) -> DataFrame:
    """Register a ``silver_<name>`` temp view for each of ``datasets`` and run one SQL statement."""
    views = SilverViews(spark, data_dir)
    for dataset in datasets:
        views.of(dataset).createOrReplaceTempView(f"silver_{dataset.name}")
    return spark.sql(query)


def read_report_sql(name: str) -> str:
    """Read the SQL query equivalent to the gold table ``name``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def daily_revenue_by_city_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report on revenue per day and city."""
    return _run_report(spark, data_dir, gold.DAILY_REVENUE)


def product_return_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report on returns per product."""
    return _run_report(spark, data_dir, gold.PRODUCT_RETURNS)


def delivery_zone_performance_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report on deliveries per zone."""
    return _run_report(spark, data_dir, gold.ZONE_PERFORMANCE)


def customer_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report on lifetime spend per customer."""
    return _run_report(spark, data_dir, gold.CUSTOMER_SUMMARY)


def _run_report(spark: SparkSession, data_dir: str, table: gold.GoldTable) -> DataFrame:
    return run_sql(spark, data_dir, read_report_sql(table.name), table.inputs)
