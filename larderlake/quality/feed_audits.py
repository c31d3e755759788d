"""Source feed audits for issues best fixed upstream: spelling variants, reloads and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.datasets import (
    CUSTOMERS,
    DELIVERY_LOGS,
    LOAD_DATE,
    ORDER_ITEMS,
    ORDERS,
    SOURCE_FILE,
    Dataset,
)
from larderlake.plans.history import get_daily_versions
from larderlake.quality.findings import audit_each_table

# Categorical columns that reports group or filter by, using exact string matching.
LABEL_COLUMNS = {
    ORDERS: ["city", "payment_mode", "status"],
    ORDER_ITEMS: ["category"],
    DELIVERY_LOGS: ["zone", "status"],
    CUSTOMERS: ["city"],
}


def find_variants(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Find spellings that differ from the most common one only in case, padding or Unicode form."""
    spelling_counts = (
        bronze.unpivot([], LABEL_COLUMNS[dataset], "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("label", F.collate(F.trim("spelling"), "UNICODE_CI"))
    )
    canonical_spellings = spelling_counts.groupBy("column_name", "label").agg(
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("row_count").alias("usual_row_count"),
    )
    joined = spelling_counts.join(canonical_spellings, ["column_name", "label"]).drop(
        "label"
    )
    return joined.filter("spelling != usual_spelling")


def find_reloads(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Find files loaded on multiple days and check whether their rows were the same each time.

    Loads are compared with an order-independent checksum, which avoids shuffling the raw rows.
    """
    row_hash = F.xxhash64(*dataset.columns, *map(F.isnull, dataset.columns))
    return (
        bronze.groupBy(SOURCE_FILE, LOAD_DATE)
        .agg(
            F.count("*").alias("rows"),
            F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
        )
        .groupBy(SOURCE_FILE)
        .agg(
            F.count("*").alias("load_count"),
            F.min(LOAD_DATE).alias("first_load"),
            F.max(LOAD_DATE).alias("last_load"),
            F.sum("rows").alias("row_count"),
            (F.min("checksum") == F.max("checksum")).alias("is_unchanged"),
        )
        .filter("load_count > 1")
    )


def count_corrections(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Count value changes between consecutive loads of a record, per data column."""
    load_window = Window.partitionBy(dataset.key).orderBy(LOAD_DATE)
    value_cols = dataset.columns[1:]
    stack_args = ", ".join(
        f"'{name}', {name} <=> before.{name}, before.{name} IS NULL, {name} IS NULL"
        for name in value_cols
    )
    stack_expr = f"stack({len(value_cols)}, {stack_args}) AS (column_name, is_same, was_null, is_null)"
    return (
        get_daily_versions(bronze.dropna(subset=dataset.key), dataset)
        .withColumns(
            {
                "before": F.lag(F.struct(*value_cols)).over(load_window),
                "age": F.datediff(LOAD_DATE, F.min(LOAD_DATE).over(load_window)),
            }
        )
        .filter("age > 0")
        .selectExpr("age", stack_expr)
        .filter("NOT is_same")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("corrections"),
            F.count_if("was_null").alias("filled_in"),
            F.count_if("is_null").alias("emptied"),
            F.avg("age").alias("avg_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants of cities, zones, categories, payment modes and statuses.

    Reports match strings exactly, so each variant splits a group or is missed by a filter. Returns
    one row per bronze table, column and variant, mapped to the most common spelling so that it can
    be fixed at the source.
    """
    return audit_each_table(spark, data_dir, find_variants, LABEL_COLUMNS)


def repeated_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that were loaded into bronze on more than one day.

    Silver keeps the latest load, so reloading an old file reverts any corrections made in between.
    ``is_unchanged`` distinguishes an identical reload from a file replaced under the same name.
    """
    return audit_each_table(spark, data_dir, find_reloads)


def corrected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns the sources correct after the first load, and how long afterwards.

    Returns one row per bronze table and column that changed between consecutive loads of a record.
    ``filled_in`` and ``emptied`` count the changes from and to null. Ages are in days since the
    record's first load.
    """
    return audit_each_table(spark, data_dir, count_corrections)
