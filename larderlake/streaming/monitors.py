"""Real-time operational monitors: zone failure rates, delayed pickups and order bursts.

Each monitor maintains a gold table that is correct for all rows seen so far. Late data may change
or retract earlier results, so the tables are updated rather than append-only. Tables that grow with
order volume are partitioned by day. A micro-batch recomputes only its own orders or customers,
using their events from the days it can affect.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larderlake.datasets import DELIVERY_LOGS, ORDERS
from larderlake.functions.columns import empty_to_null, has_status
from larderlake.functions.money import ratio
from larderlake.functions.times import (
    SECONDS_PER_DAY,
    epoch_day,
    parse_timestamp,
    seconds_between,
)
from larderlake.operators.intervals import label_sessions
from larderlake.operators.joins import KeySet, estimate_key_bytes, disable_broadcast
from larderlake.runtime import materialize_with_metrics
from larderlake.sources.lake import Lake
from larderlake.sources.tables import Table
from larderlake.streaming.backfill import backfill
from larderlake.streaming.runner import (
    StreamConfig,
    drain_batch,
    deduplicate_stream,
    stream_bronze,
)

ZONE_WINDOWS = "zone_failure_windows"
PICKUP_MATCHES = "order_pickup_matches"
ORDER_SESSIONS = "customer_order_sessions"

_DAY = "day"


def start_zone_windows(
    lake: Lake, schedule: StreamConfig, length: str = "24 hours", slide: str = "6 hours"
) -> StreamingQuery:
    """Count deduplicated delivery attempts and failures per zone in sliding pickup-time windows."""
    table = lake.gold(ZONE_WINDOWS)
    attempts = (
        stream_bronze(lake, DELIVERY_LOGS)
        .filter(has_status("success", "failed"))
        .select("delivery_id", "zone", _pickup_time().alias("pickup_time"), "status")
        .dropna(subset=["delivery_id", "pickup_time"])
    )

    def update_counts(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            drain_batch(batch_df)
            return
        windowed_df = batch_df.withColumn(
            "window", F.window("pickup_time", length, slide)
        )
        counts = windowed_df.selectExpr(
            "zone",
            "window.start AS window_start",
            "window.end AS window_end",
            "1L AS attempts",
            "bigint(status = 'failed') AS failures",
        )
        if table.exists():
            counts = counts.union(table.read().select(counts.columns))
        totals = counts.groupBy("zone", "window_start", "window_end").agg(
            F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")
        )
        table.overwrite(
            totals.withColumn("failure_rate", ratio("failures", "attempts")), tag=tag
        )

    return schedule.start(deduplicate_stream(attempts), update_counts, "update")


def start_pickup_matching(
    lake: Lake, schedule: StreamConfig, max_wait: int = 1800
) -> StreamingQuery:
    """Append orders and pickups to an event log, and recompute matches for the affected orders."""
    if max_wait > SECONDS_PER_DAY:
        raise ValueError(
            "pickups are only looked for on an order's own day and the next"
        )
    event_log = lake.derived("pickup_events")
    table = lake.gold(PICKUP_MATCHES)
    orders = stream_bronze(lake, ORDERS)
    attempts = stream_bronze(lake, DELIVERY_LOGS)
    order_events = orders.select("order_id", parse_timestamp("order_date").alias("at"))
    pickup_events = attempts.select(
        "order_id", _pickup_time().alias("at"), "delivery_id"
    )

    def update_matches(batch_df: DataFrame, tag: str) -> None:
        keys, days = _append_events(
            event_log, batch_df, "order_id", (-max_wait, 0), tag
        )
        candidates = keys.keep(
            event_log.read(partitions=days | {day + 1 for day in days})
        )
        matches = match_pickups(candidates, max_wait).withColumn(
            _DAY, epoch_day("order_date")
        )
        matches = matches.filter(F.col(_DAY).isin(days))
        if table.exists():
            matches = matches.unionByName(keys.remove(table.read(partitions=days)))
        _replace_day_partitions(table, matches, days, tag)

    events = order_events.dropna().unionByName(
        pickup_events.dropna(), allowMissingColumns=True
    )
    return schedule.start(events, update_matches)


def match_pickups(events: DataFrame, max_wait: int) -> DataFrame:
    """Left join each order event to that order's pickups at most ``max_wait`` seconds later.

    Adding a time bucket to the join key avoids a Cartesian product for an order ID with very many
    events. Events logged by more than one micro-batch are deduplicated.
    """
    events = events.distinct()
    time_bucket = F.floor(F.unix_seconds("at") / max(max_wait, 1))
    orders = events.filter("delivery_id IS NULL").select(
        "order_id", F.col("at").alias("order_date"), time_bucket.alias("cell")
    )
    pickups = events.filter("delivery_id IS NOT NULL").select(
        F.col("order_id").alias("picked_order"),
        "delivery_id",
        F.col("at").alias("pickup_time"),
        F.explode(F.array(time_bucket, time_bucket - 1)).alias("order_cell"),
    )
    wait = seconds_between("order_date", "pickup_time")
    join_cond = F.expr("order_id = picked_order AND cell = order_cell") & wait.between(
        0, max_wait
    )
    return orders.join(disable_broadcast(pickups), join_cond, "left").select(
        "order_id",
        "order_date",
        "delivery_id",
        "pickup_time",
        wait.alias("wait_seconds"),
    )


def read_pickup_matches(lake: Lake) -> DataFrame:
    """Read the order-pickup matches. Orders not picked up in time have null pickup columns."""
    return lake.gold(PICKUP_MATCHES).read().drop(_DAY)


def start_order_sessions(
    lake: Lake, schedule: StreamConfig, max_gap: int = 1800
) -> StreamingQuery:
    """Append orders to an event log, and recompute their customers' sessions on the affected days."""
    if max_gap > SECONDS_PER_DAY:
        raise ValueError(
            "an order only reaches sessions of its own day and the two beside it"
        )
    event_log = lake.derived("customer_order_events")
    table = lake.gold(ORDER_SESSIONS)
    events = stream_bronze(lake, ORDERS).select(
        empty_to_null("customer_id").alias("customer_id"),
        "order_id",
        parse_timestamp("order_date").alias("at"),
    )

    def update_sessions(batch_df: DataFrame, tag: str) -> None:
        keys, days = _append_events(
            event_log, batch_df, "customer_id", (-max_gap, 0, max_gap), tag
        )
        session_days = F.sequence(epoch_day("first_order"), epoch_day("last_order"))
        is_affected = F.arrays_overlap(
            session_days, F.lit(sorted(days)).cast("array<bigint>")
        )
        if table.exists() and days:
            # A multi-day session must be recomputed over all of its days. Sessions are partitioned
            # by their last day, so earlier partitions can be pruned.
            affected_df = keys.keep(
                table.read().filter(F.col(_DAY) >= min(days))
            ).filter(is_affected)
            days |= {
                day
                for (day,) in affected_df.select(F.explode(session_days))
                .distinct()
                .collect()
            }
        sessions = find_sessions(
            keys.keep(event_log.read(partitions=days)), max_gap
        ).filter(is_affected)
        sessions = sessions.withColumn(_DAY, epoch_day("last_order"))
        if table.exists():
            existing_df = table.read(partitions=days)
            other_customers_df = keys.remove(existing_df.filter(is_affected))
            sessions = sessions.unionByName(other_customers_df).unionByName(
                existing_df.filter(~is_affected)
            )
        _replace_day_partitions(table, sessions, days, tag)

    return schedule.start(events.dropna(), update_sessions)


def find_sessions(events: DataFrame, max_gap: int) -> DataFrame:
    """Return each customer's sessions of two or more events with gaps of at most ``max_gap`` seconds.

    A session may contain a single order if a correction shifted its timestamp slightly.
    """
    return (
        label_sessions(events, "customer_id", F.unix_seconds("at"), max_gap)
        .groupBy("customer_id", "session")
        .agg(
            F.min("at").alias("first_order"),
            F.max("at").alias("last_order"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .filter("order_count > 1 OR first_order < last_order")
        .drop("session")
    )


def read_order_bursts(lake: Lake) -> DataFrame:
    """Read the sessions that contain at least two distinct orders."""
    return lake.gold(ORDER_SESSIONS).read().filter("order_count > 1").drop(_DAY)


def stream_zone_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's failure rate over 24-hour windows that slide every six hours.

    Each successful or failed attempt counts in the four windows containing its pickup time.
    Duplicates count once, while versions that differ in zone, pickup time or status count separately.
    """
    return (
        backfill(spark, data_dir, [DELIVERY_LOGS], start_zone_windows)
        .gold(ZONE_WINDOWS)
        .read()
    )


def stream_order_pickup_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to pickups. Orders not picked up within 30 minutes have null pickup columns.

    Returns one row per order timestamp and matching pickup, across all versions of both. A
    late-arriving pickup retracts the row that reported its order as unmatched.
    """
    lake = backfill(spark, data_dir, [ORDERS, DELIVERY_LOGS], start_pickup_matching)
    return read_pickup_matches(lake)


def stream_customer_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect order bursts per customer: duplicate submissions, or deliveries that could be combined.

    Returns one row per session of two or more orders, each placed within 30 minutes of the previous
    one. A late-arriving order may merge two sessions. Guest orders are excluded.
    """
    return read_order_bursts(backfill(spark, data_dir, [ORDERS], start_order_sessions))


def _pickup_time() -> Column:
    return parse_timestamp("pickup_time", seconds_optional=True)


def _append_events(
    event_log: Table, events: DataFrame, key: str, offsets: Collection[int], tag: str
) -> tuple[KeySet, set[int]]:
    """Append a micro-batch's distinct events by day; return their keys and the days they affect."""
    events, metrics = materialize_with_metrics(
        events.distinct(),
        size=F.sum(estimate_key_bytes(key)),
        bounds=F.array(F.min(key), F.max(key)),
        days=F.flatten(
            F.collect_set(F.array(*(epoch_day("at", seconds) for seconds in offsets)))
        ),
    )
    partitioned_df = events.withColumn(_DAY, epoch_day("at")).hint("rebalance", _DAY)
    event_log.append(partitioned_df, partition_by=_DAY, tag=tag)
    return KeySet(events.select(key), metrics["size"], list(metrics["bounds"])), set(
        metrics["days"]
    )


def _replace_day_partitions(
    table: Table, rows: DataFrame, days: Collection[int], tag: str
) -> None:
    table.replace_partitions(
        rows.hint("rebalance", _DAY), days, partition_by=_DAY, tag=tag
    )
