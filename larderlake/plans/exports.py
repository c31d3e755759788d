"""Exports derived from bronze: compacted order lines and masked customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import CUSTOMERS, LOAD_DATE, ORDER_ITEMS, SOURCE_FILE, Dataset
from larderlake.operators.joins import KeySet
from larderlake.plans.conform import conform_customers
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import publish


def collapse_duplicates(
    bronze: DataFrame, dataset: Dataset, *, keep_singles: bool = True
) -> DataFrame:
    """Deduplicate rows by content, recording each version's latest load, first load and row count.

    Keeping the latest load of each version ensures that silver still selects the same version.

    The aggregation sorts all rows in a task, and a task reads at least one whole Parquet row group.
    To limit the sort, duplicate keys are found from the key column first and only their rows are
    aggregated. If ``keep_singles`` is false, rows with a unique key may be omitted.
    """
    duplicate_keys = (
        bronze.groupBy(dataset.key).count().filter("count > 1").select(dataset.key)
    )
    # The size of the full key set is an upper bound for the duplicate keys and needs no shuffle.
    candidates, unique_rows = KeySet(
        duplicate_keys, KeySet.of(bronze, dataset.key).size
    ).split(bronze)
    deduplicated = (
        candidates.groupBy(*dataset.columns)
        .agg(
            F.max(F.struct(LOAD_DATE, SOURCE_FILE)).alias("latest"),
            F.min(LOAD_DATE).alias("first_ingested_date"),
            F.count("*").alias("copies"),
        )
        .select(*dataset.columns, "latest.*", "first_ingested_date", "copies")
    )
    if not keep_singles:
        return deduplicated
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    double_cols = {
        name: F.col(name) + 0.0
        for name, dtype in dataset.types.items()
        if dtype == "double"
    }
    audit_cols = {
        "first_ingested_date": F.col(LOAD_DATE),
        "copies": F.lit(1).cast("long"),
    }
    return deduplicated.unionByName(
        unique_rows.withColumns(double_cols | audit_cols).select(deduplicated.columns)
    )


def compact_bronze_items(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the bronze order lines to a separate table with exact duplicates collapsed.

    The result has one row per distinct version of a line, with its latest load, its
    ``first_ingested_date`` and its number of ``copies``. It produces the same silver table as the
    source table, which is not modified.
    """
    deduplicated = collapse_duplicates(
        read_bronze(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS
    )
    return publish(
        deduplicated, "raw_order_items_compacted", out_dir, partition_by=LOAD_DATE
    )


def mask_customers_salted(
    spark: SparkSession,
    data_dir: str,
    *,
    salt: str = "demo-salt",
    out_dir: str | None = None,
) -> DataFrame:
    """Export customers with names dropped and email and phone replaced by salted hashes.

    The default salt is for demos only; pass a secret salt for a production export.
    """
    customers = conform_customers(read_bronze(spark, data_dir, CUSTOMERS), salt)
    return publish(
        customers.select(*CUSTOMERS.columns).drop("name"), "customers_masked", out_dir
    )
