"""Streaming alternatives to the daily batch for updating the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larderlake.datasets import (
    DATASETS,
    DELIVERY_LOGS,
    LOAD_DATE,
    ORDER_ITEMS,
    ORDERS,
    SOURCE_FILE,
    Dataset,
)
from larderlake.plans import bronze, gold, silver
from larderlake.plans.incremental import merge_orders, merge_versions, refresh_revenue
from larderlake.runtime import run_concurrently, materialize, new_scratch_path
from larderlake.sources.archive import restore_landing
from larderlake.sources.lake import Lake
from larderlake.sources.landing import (
    empty_dataframe,
    parse_files,
    stream_landing,
    with_load_date,
)
from larderlake.streaming.backfill import backfill
from larderlake.streaming.runner import (
    StreamConfig,
    drain_batch,
    deduplicate_stream,
    stream_bronze,
)

ORDER_VERSIONS = "order_versions"


def start_ingest(
    lake: Lake, schedule: StreamConfig, dataset: Dataset, load_date: date | None = None
) -> StreamingQuery:
    """Append each landing file to bronze exactly once. The load date defaults to the ingestion date."""
    table = lake.bronze(dataset)
    if not table.exists():
        table.append(
            empty_dataframe(lake.spark, dataset.bronze_schema), partition_by=LOAD_DATE
        )

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        bronze_df = with_load_date(parse_files(batch_df, dataset), dataset, load_date)
        table.append(bronze_df, partition_by=LOAD_DATE, tag=tag)

    return schedule.start(
        stream_landing(lake.spark, lake.landing_root, dataset), ingest_batch
    )


def start_silver_deliveries(lake: Lake, schedule: StreamConfig) -> StreamingQuery:
    """Upsert new bronze delivery rows into silver according to the survivorship rule."""

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        merge_versions(lake, DELIVERY_LOGS, batch_df, tag=tag)

    return schedule.start(stream_bronze(lake, DELIVERY_LOGS), upsert_batch)


def start_order_versions(lake: Lake, schedule: StreamConfig) -> StreamingQuery:
    """Append each version of an order to the table ``order_versions`` the first time it is seen."""
    table = lake.derived(ORDER_VERSIONS)

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            drain_batch(batch_df)
        else:
            table.append(batch_df, tag=tag)

    versions = deduplicate_stream(stream_bronze(lake, ORDERS).select(ORDERS.columns))
    return schedule.start(versions, append_batch, "update")


def start_daily_revenue(lake: Lake, schedule: StreamConfig) -> StreamingQuery:
    """Upsert new orders and order items into silver, and recompute revenue for the affected days.

    Both feeds are unioned into one stream so that a single writer sees them in a consistent order.
    """
    orders, items = (
        stream_bronze(lake, dataset).withColumn("feed", F.lit(dataset.name))
        for dataset in (ORDERS, ORDER_ITEMS)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if not lake.silver(ORDERS).has(tag):
            # Each micro-batch scan reads all columns of both feeds. Materialize for column pruning.
            batch_df = materialize(batch_df)
        new_orders, new_items = (
            batch_df.filter(F.col("feed") == dataset.name).select(
                dataset.bronze_columns
            )
            for dataset in (ORDERS, ORDER_ITEMS)
        )
        merge_orders(lake, new_orders, new_items, tag=tag)
        refresh_revenue(lake, tag=tag)

    return schedule.start(
        orders.unionByName(items, allowMissingColumns=True), process_batch
    )


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = bronze.ARCHIVE_LOAD_DATE,
    waves: int = 2,
) -> DataFrame:
    """Ingest each pending file exactly once, in waves with a stream restart between them.

    Returns the bronze row count and null-key count for each source file.
    """
    lake = Lake.for_output(spark)
    # Hash-bucket each file into exactly one wave, so files do not arrive in name order.
    file_bucket = F.width_bucket(
        F.hash("file_path"), F.lit(-(2**31)), F.lit(2**31), waves
    )

    def ingest_dataset(dataset: Dataset) -> None:
        config = StreamConfig(new_scratch_path(spark, "stream"))
        for wave in range(1, waves + 1):
            file_filter = file_bucket == wave
            restore_landing(
                spark, data_dir, lake.landing_root, [dataset], files=file_filter
            )
            start_ingest(lake, config, dataset, load_date).awaitTermination()

    run_concurrently(spark, ingest_dataset, DATASETS)
    null_key_count = F.count_if(F.isnull("record_id"))
    return (
        bronze.read_bronze_keys(lake)
        .groupBy("table_name", SOURCE_FILE)
        .agg(F.count("*").alias("row_count"), null_key_count.alias("null_key_rows"))
    )


def stream_silver_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver delivery table from a stream of out-of-order record versions.

    A version replaces the existing one only if the survivorship rule ranks it higher, so the result
    matches the daily batch regardless of micro-batch boundaries and restarts.
    """
    lake = backfill(spark, data_dir, [DELIVERY_LOGS], start_silver_deliveries)
    return silver.read(lake, DELIVERY_LOGS)


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order versions, no matter how often or how late they are resent.

    A version is a distinct combination of the raw data columns. Returns all emitted rows.
    """
    return (
        backfill(spark, data_dir, [ORDERS], start_order_versions)
        .derived(ORDER_VERSIONS)
        .read()
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue by city incrementally, retracting revenue on returns and corrections.

    Order items count whether they arrive before or after their order, and a group with no delivered
    orders left is deleted. Returns the gold table, which matches the daily batch output.
    """
    lake = backfill(spark, data_dir, [ORDERS, ORDER_ITEMS], start_daily_revenue)
    return gold.DAILY_REVENUE.in_report_order(lake.gold(gold.DAILY_REVENUE.name).read())
