"""Tests for streaming jobs with late-arriving data, batch replays and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from larderlake import commands
from larderlake.datasets import DELIVERY_LOGS, LOAD_DATE, ORDER_ITEMS, ORDERS
from larderlake.plans import bronze, gold, silver
from larderlake.plans.views import SilverViews
from larderlake.streaming import layers, monitors
from larderlake.streaming.runner import StreamConfig
from tests.builders import (
    delivery_attempt,
    make_bronze_df,
    header,
    write_landing_file,
    line,
    order,
)
from tests.support import assert_same_rows, reading_under


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Append rows to bronze and run a stream to completion, optionally replaying its last batch."""
    config = StreamConfig(str(tmp_path / "checkpoint"))

    def append_and_process(start_stream, rows_by_dataset, *, replay=False):
        for dataset, rows in rows_by_dataset.items():
            lake.bronze(dataset).append(
                make_bronze_df(spark, dataset, *rows), partition_by=LOAD_DATE
            )
        start_stream(lake, config).awaitTermination()
        if replay:
            delete_last_commit(Path(config.checkpoint, "commits"))
            start_stream(lake, config).awaitTermination()

    return append_and_process


def delete_last_commit(commits_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ingest_loads_replayed_and_old_files_exactly_once(lake, feed):
    def start(lake, config):
        return layers.start_ingest(lake, config, ORDERS, date(2024, 1, 1))

    write_landing_file(lake, "orders/b.csv", header(ORDERS), "O1", "O1")
    feed(start, {}, replay=True)
    write_landing_file(lake, "orders/a.csv", header(ORDERS), "O2")
    os.utime(Path(lake.landing_root, "orders/a.csv"), (0, 0))
    feed(start, {})
    assert_same_rows(
        lake.bronze(ORDERS).read().select("order_id"), [["O1"], ["O1"], ["O2"]]
    )


def test_running_stream_breaks_ties_across_batches_by_raw_values(spark, lake, tmp_path):
    # The raw string "n/a" sorts after a timestamp, although its parsed value (null) sorts first.
    versions = [
        delivery_attempt("D1", pickup_time="n/a"),
        delivery_attempt("D1"),
        delivery_attempt("D1", pickup_time="x"),
    ]
    query = layers.start_silver_deliveries(
        lake, StreamConfig(str(tmp_path / "live"), "1 second")
    )
    try:
        for version in versions:
            batch_df = make_bronze_df(spark, DELIVERY_LOGS, version)
            lake.bronze(DELIVERY_LOGS).append(batch_df, partition_by=LOAD_DATE)
            query.processAllAvailable()
    finally:
        query.stop()
    silver_df = silver.read(lake, DELIVERY_LOGS).select(
        "delivery_duration_mins", LOAD_DATE
    )
    assert_same_rows(silver_df, [(30.0, date(2024, 1, 1))])


def test_stream_upserts_into_table_written_by_daily_batch(
    spark, lake, lake_dir, tmp_path
):
    silver.store(
        lake,
        DELIVERY_LOGS,
        make_bronze_df(spark, DELIVERY_LOGS, delivery_attempt("D1")),
    )
    write_landing_file(
        lake, "delivery/a.csv", header(DELIVERY_LOGS), "D1,,,,,,,failed", "D2"
    )
    for name in ("raw_delivery_logs", "silver_deliveries"):
        commands.stream(
            spark, name=name, lake=lake_dir, checkpoint=str(tmp_path / name)
        )
    silver_df = silver.read(lake, DELIVERY_LOGS).select("delivery_id", "status")
    assert_same_rows(silver_df, [("D1", "failed"), ("D2", None)])


def test_stream_processes_history_imported_by_batch_job(
    spark, lake, lake_dir, feed, dirty_dir
):
    bronze.build_bronze(spark, dirty_dir, out_dir=lake_dir)
    expected_df = SilverViews(spark, lake_dir).delivery_logs
    feed(layers.start_silver_deliveries, {})
    assert_same_rows(silver.read(lake, DELIVERY_LOGS), expected_df)


@pytest.mark.parametrize("batch_first", [True, False])
def test_alternating_stream_and_batch_runs_break_ties_consistently(
    spark, lake, feed, batch_first
):
    bronze_table = lake.bronze(DELIVERY_LOGS)
    versions = [
        delivery_attempt("D1", pickup_time="x"),
        delivery_attempt("D1"),
        delivery_attempt("D1", pickup_time="n/a"),
    ]
    for run_index, version in enumerate(versions, start=batch_first):
        bronze_table.append(
            make_bronze_df(spark, DELIVERY_LOGS, version), partition_by=LOAD_DATE
        )
        if run_index % 2:
            silver.store(lake, DELIVERY_LOGS, bronze_table.read())
        else:
            feed(layers.start_silver_deliveries, {})
    assert_same_rows(
        silver.read(lake, DELIVERY_LOGS).select("delivery_duration_mins"), [[30.0]]
    )


@pytest.mark.parametrize(
    ("start", "step"),
    [
        (monitors.start_pickup_matching, "match_pickups"),
        (monitors.start_order_sessions, "find_sessions"),
    ],
)
def test_monitor_recomputes_only_affected_keys_and_dates(
    feed, monkeypatch, start, step
):
    later_order = order("O2", customer_id="C2", order_date="2024-01-04 10:00:00")
    feed(
        start,
        {
            ORDERS: [
                order("O1", customer_id="C1"),
                order("O2", customer_id="C2"),
                later_order,
            ]
        },
    )
    original_step = getattr(monitors, step)
    seen_order_ids = []

    def spy(events_df, limit):
        seen_order_ids.extend(row.order_id for row in events_df.collect())
        return original_step(events_df, limit)

    monkeypatch.setattr(monitors, step, spy)
    feed(
        start,
        {ORDERS: [order("O2", customer_id="C2", order_date="2024-01-01 10:05:00")]},
    )
    assert seen_order_ids == ["O2", "O2"]


def test_order_versions_stay_deduplicated_after_replay(lake, feed):
    start = layers.start_order_versions
    feed(start, {ORDERS: [order("O1"), order("O1"), order(None)]}, replay=True)
    feed(
        start,
        {
            ORDERS: [
                order("O1", "2030-01-01"),
                order(None),
                order("O1", status="returned"),
            ]
        },
    )
    assert_same_rows(
        lake.derived(layers.ORDER_VERSIONS).read().select("order_id", "status"),
        [("O1", "delivered"), ("O1", "returned"), (None, "delivered")],
    )


def test_revenue_is_counted_when_order_arrives_and_retracted_on_return(lake, feed):
    start = layers.start_daily_revenue
    revenue_table = lake.gold(gold.DAILY_REVENUE.name)
    feed(start, {ORDER_ITEMS: [line("L1", "O1")]})
    assert revenue_table.read().isEmpty()
    feed(start, {ORDERS: [order("O1")]}, replay=True)
    assert_same_rows(revenue_table.read(), [(date(2024, 1, 1), "Avonby", 10, 1, 10)])
    feed(start, {ORDERS: [order("O1", "2024-03-01", status="returned")]})
    assert revenue_table.read().isEmpty()


def test_merging_line_items_does_not_scan_orders_in_same_batch(spark, lake, feed):
    start = layers.start_daily_revenue
    revenue_table = lake.gold(gold.DAILY_REVENUE.name)
    feed(
        start,
        {
            ORDERS: [order("O1"), order("O2", city=None)],
            ORDER_ITEMS: [line("L1", "O1")],
        },
    )
    duplicate_orders = [order("O1"), order(None)] * 1_000
    lines = [
        line("L1", "O2", "2024-01-02"),
        line(None, "O1", qty=3),
        line("L2", None),
    ] * 2
    # Expect four scans of the orders: one to write them and three to merge them.
    with reading_under(spark, 4.5 * len(duplicate_orders)):
        feed(start, {ORDERS: duplicate_orders, ORDER_ITEMS: lines})
    day = date(2024, 1, 1)
    assert_same_rows(
        revenue_table.read(), [(day, "Avonby", 30, 1, 30), (day, None, 10, 1, 10)]
    )


def test_delivery_attempt_counts_once_in_each_of_four_sliding_windows(lake, feed):
    start = monitors.start_zone_windows
    failed_attempt = delivery_attempt("D1", status="failed")
    feed(start, {DELIVERY_LOGS: [failed_attempt]}, replay=True)
    reformatted = {**failed_attempt, "pickup_time": "2024-01-01 10:00"}
    feed(
        start,
        {
            DELIVERY_LOGS: [
                reformatted,
                delivery_attempt("D2", pickup_time="2024-01-01 12:00"),
            ]
        },
    )
    assert_same_rows(
        lake.gold(monitors.ZONE_WINDOWS)
        .read()
        .select("window_start", "attempts", "failures"),
        [
            (datetime(2023, 12, 31, 12), 1, 1),
            (datetime(2023, 12, 31, 18), 2, 1),
            (datetime(2024, 1, 1, 0), 2, 1),
            (datetime(2024, 1, 1, 6), 2, 1),
            (datetime(2024, 1, 1, 12), 1, 0),
        ],
    )


def test_late_arriving_pickup_clears_alert_across_week_boundary(lake, feed):
    def read_wait_times():
        return monitors.read_pickup_matches(lake).select("order_id", "wait_seconds")

    start = monitors.start_pickup_matching
    feed(
        start,
        {
            ORDERS: [
                order(key, order_date="2024-01-07 23:45:00") for key in ("O1", "O2")
            ]
        },
    )
    assert_same_rows(read_wait_times(), [("O1", None), ("O2", None)])
    pickups = [
        delivery_attempt("D1", order_id="O1", pickup_time="2024-01-08 00:15:00"),
        delivery_attempt("D2", order_id="O2", pickup_time="2024-01-08 00:15:01"),
    ]
    feed(start, {DELIVERY_LOGS: pickups}, replay=True)
    assert_same_rows(read_wait_times(), [("O1", 1800), ("O2", None)])


def test_late_arriving_order_merges_sessions_across_week_boundary(lake, feed):
    def make_batch(*timestamps):
        return {
            ORDERS: [
                order(ts, customer_id="C", order_date=f"2024-01-{ts}:00")
                for ts in timestamps
            ]
        }

    feed(
        monitors.start_order_sessions,
        make_batch("07 23:00", "07 23:30", "08 00:30", "08 00:31"),
    )
    assert monitors.read_order_bursts(lake).count() == 2
    feed(monitors.start_order_sessions, make_batch("08 00:00", "08 01:02"), replay=True)
    assert_same_rows(
        monitors.read_order_bursts(lake),
        [("C", datetime(2024, 1, 7, 23), datetime(2024, 1, 8, 0, 31), 5)],
    )


@pytest.mark.parametrize(
    ("start", "read", "rows"),
    [
        (monitors.start_pickup_matching, monitors.read_pickup_matches, 6),
        (monitors.start_order_sessions, monitors.read_order_bursts, 3),
        (
            layers.start_daily_revenue,
            lambda lake: lake.gold(gold.DAILY_REVENUE.name).read(),
            3,
        ),
    ],
    ids=["pickups", "sessions", "revenue"],
)
def test_streams_handle_extreme_sentinel_dates(lake, feed, start, read, rows):
    timestamps = ["0001-01-01 00:00:00", "1970-01-01 00:00:00", "9999-12-31 23:59:59"]
    for prefix in "AB":
        feed(
            start,
            {
                ORDERS: [
                    order(prefix + ts, customer_id="C", order_date=ts)
                    for ts in timestamps
                ]
            },
        )
    assert read(lake).count() == rows
