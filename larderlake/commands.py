"""Operational commands for a live lake: the daily batch, streams, data repairs and SQL."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larderlake.datasets import CSV_DATASETS, DATASETS
from larderlake.plans import corrections, daily_batch
from larderlake.plans.bronze import ingest
from larderlake.plans.dictionary import describe_lake
from larderlake.plans.gold import GOLD_TABLES
from larderlake.plans.sql_reports import run_sql
from larderlake.quality.landing_checks import ingest_strictly
from larderlake.quality.recovery import RECOVERED_FILES, recover_customers, replay_lines
from larderlake.sources.files import Folder
from larderlake.sources.lake import Lake
from larderlake.sources.tables import Table
from larderlake.streaming import layers, monitors
from larderlake.streaming.runner import StreamConfig

STREAMS = {
    **{
        dataset.bronze_name: partial(layers.start_ingest, dataset=dataset)
        for dataset in DATASETS
    },
    "silver_deliveries": layers.start_silver_deliveries,
    "order_versions": layers.start_order_versions,
    "daily_revenue": layers.start_daily_revenue,
    "zone_failure_windows": monitors.start_zone_windows,
    "order_pickup_matches": monitors.start_pickup_matching,
    "customer_order_sessions": monitors.start_order_sessions,
}


def daily(
    spark: SparkSession,
    *,
    landing: str,
    bronze: str,
    silver: str,
    gold: str,
    load_date: date | None = None,
    incremental: bool = False,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Load a landing folder into bronze, merge silver, refresh gold, and report on each table.

    The load date defaults to today in UTC; to resume a failed run, pass its load date. An
    incremental run merges only the new loads. A strict run sends malformed CSV lines to a
    quarantine table instead of loading them with nulls.
    """
    if not Folder(spark, landing).exists():
        raise FileNotFoundError(f"there is no landing folder at {landing}")
    lake = Lake(spark, landing, bronze, silver, gold, file_format)
    daily_batch.run(
        lake,
        load_date or _today(),
        incremental=incremental,
        ingest=ingest_strictly if strict else ingest,
    )
    return daily_batch.report(lake)


def stream(
    spark: SparkSession,
    *,
    name: str,
    lake: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Run a streaming query on a lake, resuming from its checkpoint.

    With a trigger interval such as "1 minute" it runs indefinitely. Without one it processes all
    available data and stops.
    """
    if name not in STREAMS:
        raise ValueError(
            f"there is no stream {name!r}; choose one of {', '.join(STREAMS)}"
        )
    STREAMS[name](
        Lake.at(spark, lake), StreamConfig(checkpoint, every)
    ).awaitTermination()


def sql(spark: SparkSession, *, data_dir: str, file: str) -> DataFrame:
    """Run the SQL statement in a local file against the silver and gold tables.

    The available views are silver_orders, silver_order_items, silver_delivery_logs,
    silver_customers and gold_<name> for each gold table the daily batch has written.
    """
    for name in (gold_table.name for gold_table in GOLD_TABLES):
        if (stored_table := Lake.at(spark, data_dir).gold(name)).exists():
            stored_table.read().createOrReplaceTempView(f"gold_{name}")
    return run_sql(spark, data_dir, Path(file).read_text(encoding="utf-8"))


def table(spark: SparkSession, *, path: str) -> DataFrame:
    """Read the current rows of a stored table."""
    return Table(spark, path).read()


def dictionary(spark: SparkSession, *, lake: str) -> DataFrame:
    """List every column of a lake's twelve tables, with its type, row count and null count."""
    return describe_lake(Lake.at(spark, lake))


def withdraw(spark: SparkSession, *, lake: str, load_date: date) -> DataFrame:
    """Roll back a bad load from all three layers of a lake, and report on each table."""
    corrections.withdraw_load(Lake.at(spark, lake), load_date)
    return daily_batch.report(Lake.at(spark, lake))


def erase(
    spark: SparkSession, *, lake: str, requests: str, today: date | None = None
) -> None:
    """Apply contact data erasure requests from a Parquet table of customer_id and requested_on."""
    requests_df = spark.read.parquet(requests)
    corrections.erase_contact_data(Lake.at(spark, lake), requests_df, today or _today())


def replay(spark: SparkSession, *, lake: str, load_date: date | None = None) -> None:
    """Replay quarantined CSV lines whose only problem is reordered, extra or missing columns."""
    for dataset in CSV_DATASETS:
        replay_lines(Lake.at(spark, lake), dataset, load_date or _today())


def recover(
    spark: SparkSession, *, lake: str, load_date: date | None = None
) -> DataFrame:
    """Load pending customer files, recover complete records from corrupt ones, and list those."""
    recover_customers(Lake.at(spark, lake), load_date or _today())
    return Lake.at(spark, lake).derived(RECOVERED_FILES).read()


def _today() -> date:
    return datetime.now(timezone.utc).date()


COMMANDS = (daily, stream, sql, table, dictionary, withdraw, erase, replay, recover)
