"""Last-mile delivery analytics: wait times, rider performance and zone load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.functions.columns import has_status
from larderlake.functions.money import ratio, total
from larderlake.functions.times import seconds_between, utc_date, utc_hour
from larderlake.operators.cumulative import cumulative_histogram, percentile
from larderlake.operators.intervals import (
    compute_daily_peak_concurrency,
    merge_into_sessions,
    find_overlapping_pairs,
)
from larderlake.operators.joins import disable_broadcast, skew_aware_join
from larderlake.plans.conform import summarize_attempts_per_order
from larderlake.plans.views import SilverViews


def with_delivery_waits(orders: DataFrame, delivery_logs: DataFrame) -> DataFrame:
    """Add each order's attempt summary and ``wait``, the seconds to its first successful delivery.

    The wait is null if it is unknown or negative.
    """
    wait_seconds = seconds_between("order_date", "delivered_at")
    joined = orders.join(
        disable_broadcast(summarize_attempts_per_order(delivery_logs)),
        "order_id",
        "left",
    )
    return joined.withColumn("wait", F.when(wait_seconds >= 0, wait_seconds))


def wait_percentiles(order_waits: DataFrame, on_time_seconds: int) -> DataFrame:
    """Compute exact wait time percentiles and the on-time rate per city and order hour."""
    group_keys = ["city", "order_hour"]
    counts = (
        order_waits.dropna(subset="wait")
        .groupBy(
            "city",
            utc_hour("order_date").alias("order_hour"),
            F.col("wait").alias("value"),
        )
        .count()
    )
    on_time_count = F.when(F.col("value") <= on_time_seconds, F.col("count")).otherwise(
        0
    )
    return (
        cumulative_histogram(counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("order_count"),
            *(
                percentile(percent).alias(f"p{percent}_seconds")
                for percent in (50, 90, 99)
            ),
            ratio(F.sum(on_time_count), F.sum("count")).alias("on_time_share"),
        )
    )


def returns_by_wait(
    order_waits: DataFrame, band_minutes: int = 30, max_band: int = 180
) -> DataFrame:
    """Compute the return rate of delivered or returned orders by wait band and failure flag."""
    band = F.floor(F.col("wait") / (60 * band_minutes)) * band_minutes
    band = F.when(band > max_band, max_band).otherwise(band).cast("int")
    is_returned = has_status("returned")
    had_failure = F.zeroifnull("failed_attempts") > 0
    return (
        order_waits.filter(has_status("delivered", "returned"))
        .groupBy(band.alias("wait_band"), had_failure.alias("had_failure"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_returned).alias("returned_orders"),
            ratio(F.count_if(is_returned), F.count("*")).alias("return_rate"),
            total(F.when(is_returned, F.col("order_total"))).alias("returned_value"),
        )
    )


def summarize_first_attempts(delivery_logs: DataFrame) -> DataFrame:
    """Aggregate success and retry metrics by the zone of each order's first completed attempt."""
    pickup = F.col("pickup_time")
    failed = has_status("failed")
    per_order = (
        delivery_logs.filter(has_status("success", "failed"))
        .dropna(subset=["order_id", "pickup_time"])
        .groupBy("order_id")
        .agg(
            F.min(
                F.struct(pickup, "delivery_id", "zone", failed.alias("failed"))
            ).alias("first"),
            F.min(F.when(~failed, pickup)).alias("successful_pickup"),
            F.count("*").alias("attempts"),
        )
    )
    first_failed = F.col("first.failed")
    delivered = F.col("successful_pickup").isNotNull()
    recovery_seconds = seconds_between("first.pickup_time", "successful_pickup")
    return per_order.groupBy("first.zone").agg(
        F.count("*").alias("order_count"),
        ratio(F.count_if(~first_failed), F.count("*")).alias("first_attempt_rate"),
        F.count_if(first_failed & delivered).alias("recovered_orders"),
        F.count_if(~delivered).alias("undelivered_orders"),
        F.sum(F.col("attempts") - 1).alias("extra_trips"),
        (F.avg(F.when(first_failed, recovery_seconds)) / 60).alias("avg_recovery_mins"),
    )


def compare_riders_to_zone_baseline(delivery_logs: DataFrame) -> DataFrame:
    """Compare each rider's failures and trip durations with a baseline weighted by zone mix."""
    duration = F.col("delivery_duration_mins")
    trips = delivery_logs.select(
        "rider_id",
        "zone",
        utc_date("pickup_time").alias("day"),
        has_status("failed").eqNullSafe(True).cast("int").alias("failed"),
        F.when(has_status("success") & (duration > 0), duration).alias("minutes"),
    )
    zone_baselines = trips.groupBy("zone").agg(
        F.avg("failed").alias("zone_failure_rate"),
        F.avg("minutes").alias("zone_minutes"),
    )
    expected_minutes = F.when(F.col("minutes").isNotNull(), F.col("zone_minutes"))
    return (
        skew_aware_join(
            trips.dropna(subset="rider_id"), zone_baselines, "zone", null_safe=True
        )
        .groupBy("rider_id")
        .agg(
            F.count("*").alias("attempts"),
            F.sum("failed").alias("failures"),
            F.sum("zone_failure_rate").alias("expected_failures"),
            F.count_distinct("day").alias("active_days"),
            F.avg("minutes").alias("avg_minutes"),
            ratio(F.sum("minutes"), F.sum(expected_minutes)).alias("pace_index"),
        )
    )


def to_trip_intervals(delivery_logs: DataFrame, *columns: str) -> DataFrame:
    """Convert attempts with a pickup time to intervals in epoch seconds.

    The interval has zero length if the delivery time is null or not after the pickup.
    """
    start = F.unix_seconds("pickup_time")
    end = F.greatest(start, F.unix_seconds("delivery_time"))
    started_attempts = delivery_logs.dropna(subset="pickup_time")
    return started_attempts.select(*columns, start.alias("start"), end.alias("end"))


def sessionize_shifts(delivery_logs: DataFrame, max_break_minutes: int) -> DataFrame:
    """Sessionize each rider's trips into shifts, splitting on gaps over ``max_break_minutes``."""
    failed = has_status("failed").eqNullSafe(True).cast("int")
    count_columns = {"trip_count": F.lit(1), "failed_trips": failed}
    trips = to_trip_intervals(delivery_logs, "rider_id", "status").dropna(
        subset="rider_id"
    )
    trips = trips.withColumns(count_columns)
    return merge_into_sessions(
        trips, "rider_id", 60 * max_break_minutes, list(count_columns)
    ).select(
        "rider_id",
        F.timestamp_seconds("start").alias("shift_start"),
        F.timestamp_seconds("end").alias("shift_end"),
        *count_columns,
        F.col("covered").alias("busy_seconds"),
    )


def find_overlapping_trips(delivery_logs: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping trips by the same rider."""
    trips = (
        to_trip_intervals(delivery_logs, "rider_id", "delivery_id", "zone")
        .dropna(subset=["rider_id", "delivery_id"])
        .filter("end > start")
    )
    return find_overlapping_pairs(trips, "rider_id", "delivery_id").selectExpr(
        "least(earlier.delivery_id, later.delivery_id) AS delivery_a",
        "greatest(earlier.delivery_id, later.delivery_id) AS delivery_b",
        "rider_id",
        "least(earlier.end, later.end) - later.start AS overlap_seconds",
        "(earlier.zone = later.zone) IS TRUE AS same_zone",
    )


def find_peak_concurrency(delivery_logs: DataFrame) -> DataFrame:
    """Find peak trip concurrency and when it was first reached, per zone and pickup date."""
    return compute_daily_peak_concurrency(
        to_trip_intervals(delivery_logs, "zone").filter("end > start"), "zone"
    ).select(
        "zone",
        F.date_from_unix_date(F.col("day").cast("int")).alias("pickup_date"),
        F.col("started").alias("trip_count"),
        F.col("peak").alias("peak_trips"),
        F.timestamp_seconds("peak_at").alias("peak_time"),
    )


def order_to_door_percentiles(
    spark: SparkSession, data_dir: str, *, on_time_seconds: int = 3600
) -> DataFrame:
    """Report exact p50, p90 and p99 order-to-delivery times per city and hour of day.

    The wait runs until the first successful delivery, so it includes failed attempts. Unknown and
    negative waits are excluded. ``on_time_share`` is the fraction within ``on_time_seconds``.
    """
    views = SilverViews(spark, data_dir)
    return wait_percentiles(
        with_delivery_waits(views.order_headers, views.delivery_logs), on_time_seconds
    )


def returns_by_delivery_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return rate and returned value by wait time and whether any attempt failed.

    Waits are grouped into 30-minute bands, with a final band for three hours or more. Only
    delivered and returned orders are included; unknown waits fall into the null band.
    """
    views = SilverViews(spark, data_dir)
    return returns_by_wait(with_delivery_waits(views.orders, views.delivery_logs))


def first_attempt_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first-attempt delivery rate and retry overhead per zone.

    Only successful or failed attempts with a pickup time are included, and each order is attributed
    to the zone of its first attempt. A recovered order failed first and succeeded later;
    ``avg_recovery_mins`` is the mean time between those two pickups.
    """
    return summarize_first_attempts(SilverViews(spark, data_dir).delivery_logs)


def rider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rider with the baseline of the zones they served.

    ``expected_failures`` sums the zone failure rate over the rider's attempts. ``pace_index`` is
    the ratio of actual to zone-average duration for their successful trips; above 1 is slower.
    """
    return compare_riders_to_zone_baseline(SilverViews(spark, data_dir).delivery_logs)


def rider_shifts(
    spark: SparkSession, data_dir: str, *, max_break_minutes: int = 90
) -> DataFrame:
    """Reconstruct rider shifts from their trips, including the busy time per shift.

    A shift ends when no trip starts within ``max_break_minutes`` of the latest trip end so far.
    ``busy_seconds`` does not double-count overlapping trips.
    """
    return sessionize_shifts(
        SilverViews(spark, data_dir).delivery_logs, max_break_minutes
    )


def rider_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips by the same rider, which may indicate batching or a shared login.

    Returns one row per pair, smaller id first, with the overlap in seconds and whether both trips
    are in the same zone. Trips that only share an endpoint don't overlap.
    """
    return find_overlapping_trips(SilverViews(spark, data_dir).delivery_logs)


def zone_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent deliveries per zone and day, for rider capacity planning.

    Returns one row per zone and UTC day on which a trip starts. Trips still in progress from the
    previous day are included, so the peak may start at midnight.
    """
    return find_peak_concurrency(SilverViews(spark, data_dir).delivery_logs)
