"""Silver layer: the conformed tables, upserted by key so that reruns are idempotent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import (
    CUSTOMERS,
    DATASETS,
    DELIVERY_LOGS,
    ORDER_ITEMS,
    ORDERS,
    Dataset,
)
from larderlake.functions.money import TOTAL_TYPE
from larderlake.operators.joins import KeySet, union_all
from larderlake.operators.upsert import create, read_keyed_table, upsert
from larderlake.plans import conform
from larderlake.plans.controls import control_figures
from larderlake.plans.views import SilverViews
from larderlake.runtime import run_concurrently, short_lived_stages
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import Lake

# The column summed for each table's control total, used to reconcile runs.
CONTROL_COLUMNS = {
    CUSTOMERS: "loyalty_points",
    ORDER_ITEMS: "net_price",
    ORDERS: "order_total",
    DELIVERY_LOGS: "delivery_duration_mins",
}

# Row-level transforms for the datasets that need no join and have few duplicate keys.
ROW_LEVEL_TRANSFORMS = {
    ORDER_ITEMS: conform.price_lines,
    DELIVERY_LOGS: conform.time_attempts,
}


def to_silver_rows(
    dataset: Dataset, bronze: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Conform bronze rows to the stored silver schema, adding order totals if given ``lines``."""
    conformed = conform.STANDALONE_CONFORMERS[dataset](
        conform.preserve_raw_values(bronze, dataset)
    )
    return (
        conformed
        if lines is None
        else conform.attach_totals(conformed, conform.aggregate_line_totals(lines))
    )


def to_silver_rows_low_shuffle(dataset: Dataset, bronze: DataFrame) -> DataFrame:
    """Low-shuffle variant of :func:`to_silver_rows` for datasets in ``ROW_LEVEL_TRANSFORMS``.

    Duplicate keys are found from the key column alone, and only their rows are shuffled.
    """
    duplicate_keys = bronze.groupBy(dataset.key).count().filter("count > 1")
    candidates, unique_rows = KeySet.stored(duplicate_keys, dataset.key).split(bronze)
    latest = conform.get_latest_versions(candidates, dataset).repartitionByRange(
        dataset.key
    )
    return ROW_LEVEL_TRANSFORMS[dataset](
        conform.preserve_raw_values(unique_rows.unionByName(latest), dataset)
    )


def store(
    lake: Lake, dataset: Dataset, bronze: DataFrame, *, tag: str | None = None
) -> None:
    """Conform a full bronze table and upsert it into silver.

    Order totals are computed from the stored lines, so the two tables stay consistent.
    """
    table = lake.silver(dataset)
    with table.sole_writer(), short_lived_stages(lake.spark):
        if dataset in ROW_LEVEL_TRANSFORMS:
            write_fn = upsert if table.exists() else create
            write_fn(
                table, to_silver_rows_low_shuffle(dataset, bronze), dataset.key, tag=tag
            )
        else:
            lines = read(lake, ORDER_ITEMS) if dataset is ORDERS else None
            upsert(table, to_silver_rows(dataset, bronze, lines), dataset.key, tag=tag)


def read(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read the stored silver table for ``dataset``."""
    return read_keyed_table(lake.silver(dataset)).drop(conform.RAW_VALUES)


def for_each_table(spark: SparkSession, step: Callable[[Dataset], object]) -> None:
    """Run ``step`` for every dataset concurrently, except that orders run after order items."""
    chains = [(ORDER_ITEMS, ORDERS), (DELIVERY_LOGS,), (CUSTOMERS,)]
    run_concurrently(spark, lambda chain: [step(dataset) for dataset in chain], chains)


def report(lake: Lake) -> DataFrame:
    """Return the row count and control total of each stored silver table."""
    return union_all(
        control_figures(dataset.name, read(lake, dataset), column)
        for dataset, column in CONTROL_COLUMNS.items()
    )


def build_silver_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Lake:
    """Upsert all bronze rows in ``data_dir`` into silver under ``out_dir`` and return the lake."""
    lake = Lake.for_output(spark, out_dir)
    for_each_table(
        spark,
        lambda dataset: store(lake, dataset, read_bronze(spark, data_dir, dataset)),
    )
    return lake


def build_silver(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert all four bronze tables into silver and report bronze and silver row counts.

    Returns one row per table. ``control_total`` is the exact sum of the loyalty points, net prices,
    order totals or delivery minutes, and can be used to reconcile two runs.
    """
    silver_stats = report(build_silver_lake(spark, data_dir, out_dir))
    bronze_stats = union_all(
        control_figures(dataset.name, read_bronze(spark, data_dir, dataset))
        for dataset in DATASETS
    )
    bronze_stats = bronze_stats.select(
        "table_name", F.col("row_count").alias("bronze_rows")
    )
    return bronze_stats.join(silver_stats, "table_name")


def silver_customers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert one row per customer, with contact details masked, and return the table.

    Email and phone are hashed with SHA-256, and a sign-up date that is not a valid ``yyyy-MM-dd``
    becomes null. The latest version is kept whole: nulls are never filled from older versions.
    """
    return _write_silver_table(spark, data_dir, CUSTOMERS, out_dir)


def silver_order_items(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert one row per order line, with its net price and discount, and return the table.

    Price and percentage are rounded to two places first; the amounts are then exact, with halves
    rounded away from zero. A null, NaN or out-of-range value makes the amounts null.
    """
    return _write_silver_table(spark, data_dir, ORDER_ITEMS, out_dir)


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the net price and discount of the silver lines per order.

    Unlike the silver orders, this includes order ids that appear only in the lines, including the
    null id. A sum is null if none of the lines has an amount.
    """
    totals = conform.aggregate_line_totals(SilverViews(spark, data_dir).order_items)
    return totals.withColumns(
        {name: F.col(name).cast(TOTAL_TYPE) for name in conform.ORDER_TOTALS}
    )


def silver_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert one row per order, with its line totals, and return the table.

    The order time must be ``yyyy-MM-dd HH:mm:ss`` in UTC, or it becomes null. An empty customer id
    indicates a guest and becomes null. An order without lines totals 0.00.
    """
    return _write_silver_table(spark, data_dir, ORDERS, out_dir)


def silver_delivery_logs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert one row per delivery attempt, with its duration, and return the table.

    Timestamps are parsed with or without seconds. ``is_incomplete`` is true if a timestamp is
    missing or the status is a non-null value other than success.
    """
    return _write_silver_table(spark, data_dir, DELIVERY_LOGS, out_dir)


def _write_silver_table(
    spark: SparkSession, data_dir: str, dataset: Dataset, out_dir: str | None
) -> DataFrame:
    lake = Lake.for_output(spark, out_dir)
    all_load_views = SilverViews(spark, data_dir, F.lit(True))
    lines = all_load_views.order_items if dataset is ORDERS else None
    conformed = to_silver_rows(dataset, all_load_views.bronze(dataset), lines)
    upsert(lake.silver(dataset), conformed, dataset.key)
    return read(lake, dataset)
