"""Data corrections: rolling back a bad load and erasing customer contact data on request.

Both modify bronze and then rebuild only the affected silver keys from it. Every step is
idempotent, so a failed run can simply be retried.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import (
    CUSTOMERS,
    DATASETS,
    LOAD_DATE,
    ORDER_ITEMS,
    ORDERS,
    Dataset,
)
from larderlake.operators.joins import (
    KeySet,
    join_null_safe,
    disable_broadcast,
    union_all,
)
from larderlake.operators.upsert import replace_keys
from larderlake.plans import bronze, daily_batch, gold, silver
from larderlake.plans.drills import effect_of
from larderlake.plans.views import SilverViews
from larderlake.runtime import run_concurrently, materialize, short_lived_stages
from larderlake.sources.lake import Lake

log = logging.getLogger(__name__)

_CONTACT_COLUMNS = ("email", "phone")


def withdraw_load(lake: Lake, load_date: date) -> None:
    """Move one load from bronze to the ``withdrawn`` tables and roll it back in silver and gold.

    Each affected record reverts to its latest remaining version, or is deleted if none remains.
    """
    spark = lake.spark
    tag = daily_batch.open_run(lake, load_date, "withdrawal")

    def move_to_withdrawn(dataset: Dataset) -> None:
        table = lake.bronze(dataset)
        with table.sole_writer():
            rows = table.read(partitions=[load_date])
            lake.withdrawn(dataset).append(rows, partition_by=LOAD_DATE, tag=tag)
            table.replace_partitions(
                rows.limit(0), [load_date], partition_by=LOAD_DATE, tag=tag
            )

    def read_withdrawn(dataset: Dataset) -> DataFrame:
        return lake.withdrawn(dataset).read(partitions=[load_date])

    @short_lived_stages(spark)
    def rebuild_affected_keys(dataset: Dataset) -> None:
        affected, lines = [read_withdrawn(dataset)], None
        if dataset is ORDERS:
            # A withdrawn line affects both its order in this load and the order it reverts to.
            lines = silver.read(lake, ORDER_ITEMS)
            withdrawn_lines = read_withdrawn(ORDER_ITEMS)
            affected += [
                withdrawn_lines,
                KeySet.of(withdrawn_lines, ORDER_ITEMS.key).keep_null_safe(lines),
            ]
        keys = materialize(union_all(rows.select(dataset.key) for rows in affected))
        keys = KeySet.of(keys, dataset.key)
        versions = keys.keep_null_safe(lake.bronze(dataset).read())
        rows = silver.to_silver_rows(dataset, versions, lines and keys.keep(lines))
        replace_keys(lake.silver(dataset), keys, rows, tag=tag)

    run_concurrently(spark, move_to_withdrawn, DATASETS)
    silver.for_each_table(spark, rebuild_affected_keys)
    run_concurrently(
        spark,
        lambda table: gold.refresh_gold_table(lake, table, tag=tag),
        gold.GOLD_TABLES,
    )


def erase_contact_data(lake: Lake, requests: DataFrame, today: date) -> dict[str, int]:
    """Set email and phone to null in all three layers for customers whose erasure request is due.

    A request is due unless its ``requested_on`` is after ``today``. Only the loads and key ranges
    containing those customers are rewritten, and no copy of their old rows is retained. Returns the
    number of rows erased per layer. Erasing the landing files is the sender's responsibility.
    """
    due = requests.filter(~(F.col("requested_on") > today).eqNullSafe(True))
    due = KeySet.of(due.dropna(subset=CUSTOMERS.key), CUSTOMERS.key)
    bronze_table = lake.bronze(CUSTOMERS)
    summary_table = lake.gold(gold.CUSTOMER_SUMMARY.name)

    def filter_pending_erasure(rows: DataFrame) -> DataFrame:
        return due.keep(rows.dropna(how="all", subset=_CONTACT_COLUMNS))

    with bronze_table.sole_writer():
        counts_by_load = dict(
            filter_pending_erasure(bronze_table.read())
            .groupBy(LOAD_DATE)
            .count()
            .collect()
        )
        rows, null_string = bronze_table.read(partitions=counts_by_load), F.lit(
            None
        ).cast("string")
        redacted = due.keep(rows).withColumns(
            dict.fromkeys(_CONTACT_COLUMNS, null_string)
        )
        rows = due.remove(rows).unionByName(redacted).hint("rebalance", LOAD_DATE)
        bronze_table.replace_partitions(rows, counts_by_load, partition_by=LOAD_DATE)
    erased_counts = {"bronze": sum(counts_by_load.values())}

    # Contact data is a deduplication tiebreaker, so erasing it may change which version is kept.
    erased_counts["silver"] = filter_pending_erasure(
        silver.read(lake, CUSTOMERS)
    ).count()
    with short_lived_stages(lake.spark):
        replacements = silver.to_silver_rows(CUSTOMERS, due.keep(bronze_table.read()))
        replace_keys(lake.silver(CUSTOMERS), due, replacements)

    with summary_table.sole_writer():
        rows = summary_table.read()
        erased_counts["gold"] = filter_pending_erasure(rows).count()
        customers = due.keep(silver.read(lake, CUSTOMERS)).select(CUSTOMERS.columns)
        aggregates = due.keep(rows).drop(*CUSTOMERS.columns[1:])
        rebuilt = customers.join(disable_broadcast(aggregates), CUSTOMERS.key)
        summary_table.overwrite(due.remove(rows).unionByName(rebuilt))
    log.info("rows whose contact data was erased: %s", erased_counts)
    return erased_counts


def retract_load(
    spark: SparkSession, data_dir: str, *, load_date: date = date(2024, 3, 10)
) -> DataFrame:
    """Build the lake, fully roll back one load, and report on every table.

    Returns one row per table, with its resulting row count and control total and the number of rows
    added and removed. ``larderlake withdraw`` does the same to a live lake.
    """
    lake = silver.build_silver_lake(spark, data_dir)
    run_concurrently(
        spark, lambda dataset: bronze.import_history(lake, data_dir, dataset), DATASETS
    )
    run_concurrently(
        spark, lambda table: gold.refresh_gold_table(lake, table), gold.GOLD_TABLES
    )
    diff = effect_of(lake, lambda: withdraw_load(lake, load_date), loads=[load_date])
    diff = diff.drop("rows_first", "rows_second")
    return join_null_safe(daily_batch.report(lake), diff, ["layer", "table_name"])


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = bronze.ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load customers into all three layers and apply ``erasure_requests``.

    Returns every stored customer row with its ``layer``. Customers who share an email or phone with
    an erased customer are unaffected. ``larderlake erase`` does the same to a live lake.
    """
    lake = Lake.for_output(spark, out_dir)
    summary_table = lake.gold(gold.CUSTOMER_SUMMARY.name)
    if not summary_table.exists():
        bronze.import_history(lake, data_dir, CUSTOMERS)
        silver.store(lake, CUSTOMERS, lake.bronze(CUSTOMERS).read(), tag="history")
        orders = SilverViews(spark, data_dir).orders
        summary_table.overwrite(
            gold.summarize_customers(silver.read(lake, CUSTOMERS), orders)
        )
    erase_contact_data(
        lake, spark.read.parquet(f"{data_dir}/erasure_requests.parquet"), today
    )

    bronze_rows = lake.bronze(CUSTOMERS).read()
    layers = {
        "bronze": bronze_rows,
        "silver": silver.read(lake, CUSTOMERS),
        "gold": summary_table.read(),
    }
    return union_all(
        rows.withColumn("registered_on", F.col("registered_on").cast("string"))
        .to(bronze_rows.schema)
        .select(F.lit(layer).alias("layer"), "*")
        for layer, rows in layers.items()
    )
