"""Operators on time intervals, given as the columns ``start`` and ``end`` in epoch seconds.

To avoid processing a whole group in one task, they partition by group and day, pre-aggregate to at
most one row per second, and carry a single summary row from each day to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larderlake.functions.times import SECONDS_PER_DAY
from larderlake.operators.joins import disable_broadcast, skew_aware_join
from larderlake.runtime import materialize_with_metrics, shuffle_partitions

_FINEST_CELL_BITS = 12
_BITS_PER_SCALE = 6


def merge_into_sessions(
    intervals: DataFrame, key: str, max_gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's intervals while the next starts within ``max_gap`` of the latest end.

    Returns one row per session: the key, ``start``, ``end``, the seconds ``covered`` by at least
    one interval, and the sum of each of ``sum_cols``.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    session_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    session_aggs += [F.sum("covered").alias("covered"), *sums]
    starts = (
        intervals.groupBy(key, "start")
        .agg(F.max("end").alias("end"), *sums)
        .withColumn("day", _epoch_day("start"))
    )
    carryover = (
        starts.groupBy(key, "day")
        .agg(F.max("end").alias("end"))
        .select(
            key,
            "day",
            F.max("end")
            .over(_preceding_rows_window([key], "day"))
            .alias("carried_end"),
        )
    )
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reached")
    prev_max_end_in_day = F.max(end).over(_preceding_rows_window([key, "day"], "start"))
    is_new_session = (prev_max_end.isNull() | (start - prev_max_end > max_gap)).cast(
        "int"
    )
    # A piece groups a session's intervals that start on one day. Piece 0 continues an earlier day.
    partial_sessions = (
        starts.join(disable_broadcast(carryover), [key, "day"])
        .withColumn("reached", F.greatest("carried_end", prev_max_end_in_day))
        .withColumns(
            {
                "piece": F.sum(is_new_session).over(
                    Window.partitionBy(key, "day").orderBy(start)
                ),
                "covered": F.greatest(end - F.greatest(start, prev_max_end), F.lit(0)),
            }
        )
        .groupBy(key, "day", "piece")
        .agg(*session_aggs)
    )
    session = F.count_if(F.col("piece") > 0).over(
        Window.partitionBy(key).orderBy(start)
    )
    return (
        partial_sessions.withColumn("session", session)
        .groupBy(key, "session")
        .agg(*session_aggs)
        .drop("session")
    )


def label_sessions(
    events: DataFrame, key: str, epoch_seconds: Column, max_gap: int
) -> DataFrame:
    """Add each event's ``session`` number, starting a new one after a gap over ``max_gap`` seconds.

    Events in the same time bucket of ``max_gap + 1`` seconds always share a session, so only the
    first and last timestamp of each bucket need to be sorted.
    """
    events = events.withColumn("cell", F.floor(epoch_seconds / (max_gap + 1)))
    bucket_window = Window.partitionBy(key).orderBy("cell")
    bucket_sessions = (
        events.groupBy(key, "cell")
        .agg(F.min(epoch_seconds).alias("start"), F.max(epoch_seconds).alias("end"))
        .withColumn(
            "opens", F.col("start") - F.lag("end").over(bucket_window) > max_gap
        )
        .select(key, "cell", F.count_if("opens").over(bucket_window).alias("session"))
    )
    return skew_aware_join(
        events, disable_broadcast(bucket_sessions), [key, "cell"]
    ).drop("cell")


def compute_daily_peak_concurrency(intervals: DataFrame, key: str) -> DataFrame:
    """Return the count of intervals ``started`` and ``peak`` concurrency per key and epoch ``day``.

    Days on which no interval starts are omitted. ``peak_at`` is the first second with ``peak``
    intervals open. End times are exclusive.
    """
    deltas = (
        intervals.selectExpr(key, "stack(2, start, 1, end, -1) AS (second, step)")
        .groupBy(key, "second")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started")
        )
        .withColumn("day", _epoch_day("second"))
    )
    # Concurrency is relative to midnight, so each day can be processed independently.
    relative_concurrency = F.sum("step").over(
        Window.partitionBy(key, "day").orderBy("second")
    )
    daily_stats = (
        deltas.withColumn("level", relative_concurrency)
        .groupBy(key, "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum("started").alias("started"),
            F.min("second").alias("first_step"),
            F.max("level").alias("rise"),
            F.max_by("second", F.struct("level", -F.col("second"))).alias("rise_at"),
        )
    )
    midnight = F.col("day") * SECONDS_PER_DAY
    peaks_at_midnight = (F.col("first_step") > midnight) & (F.col("rise") <= 0)
    open_at_midnight = F.zeroifnull(
        F.sum("step").over(_preceding_rows_window([key], "day"))
    )
    return daily_stats.select(
        key,
        "day",
        "started",
        (
            open_at_midnight + F.when(peaks_at_midnight, 0).otherwise(F.col("rise"))
        ).alias("peak"),
        F.when(peaks_at_midnight, midnight)
        .otherwise(F.col("rise_at"))
        .alias("peak_at"),
    ).filter("started > 0")


def find_overlapping_pairs(
    intervals: DataFrame, key: str, id_col: str, *, tile_rows: int = 256
) -> DataFrame:
    """Return each key's overlapping non-empty interval pairs as structs ``earlier`` and ``later``.

    Two intervals overlap if one starts inside the other, so an equi-join on the key and a time
    bucket (``cell``) matches each pair once. Intervals are split into buckets of about an hour, or
    64, 4,096, ... times that for very long ones. This caps each interval at 65 buckets, even with
    invalid timestamps. Start times are looked up at every bucket width in use.

    A skewed bucket has few input rows but produces many pairs, which adaptive query execution can't
    detect. Its start rows are therefore salted into tiles of about ``tile_rows`` rows, which are
    repartitioned across all tasks.
    """
    intervals, metrics = materialize_with_metrics(
        intervals.withColumn("bits", _cell_bits()), widths=F.collect_set("bits")
    )
    record = F.struct(
        *(column for column in intervals.columns if column not in (key, "bits"))
    )
    buckets = F.expr("sequence(shiftright(start, bits), shiftright(end - 1, bits))")
    bucketed = intervals.select(
        key, "bits", F.explode(buckets).alias("cell"), record.alias("earlier")
    )
    widths = F.lit(sorted(metrics["widths"])).cast("array<int>")
    starts = intervals.select(
        key, F.explode(widths).alias("bits"), record.alias("later")
    )
    starts = starts.withColumn("cell", F.expr("shiftright(later.start, bits)"))
    earlier, later = F.col("earlier"), F.col("later")
    earlier_key, later_key = (
        F.struct(interval.start, interval[id_col]) for interval in (earlier, later)
    )
    join_keys = [key, "bits", "cell"]
    tile_counts = starts.groupBy(join_keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets, metrics = materialize_with_metrics(
        tile_counts.filter("tiles > 1"), cells=F.count("*")
    )
    if metrics["cells"]:
        tile_counts = F.coalesce("tiles", F.lit(1))
        num_partitions = shuffle_partitions(intervals.sparkSession)
        all_salts = F.explode(F.sequence(F.lit(0), tile_counts - 1))
        row_salt = F.pmod(F.xxhash64(later), tile_counts)
        bucketed, starts = (
            skew_aware_join(side, skewed_buckets, join_keys, "left")
            .withColumn("tile", salt)
            .repartition(num_partitions, *join_keys, "tile")
            for side, salt in ((bucketed, all_salts), (starts, row_salt))
        )
        join_keys.append("tile")
    return (
        bucketed.join(disable_broadcast(starts), join_keys)
        .filter((earlier_key < later_key) & (later.start < earlier.end))
        .select(key, earlier, later)
    )


def _cell_bits() -> Column:
    length_bits = F.length(F.bin(F.col("end") - F.col("start")))
    scale = F.floor((length_bits - _FINEST_CELL_BITS - 1) / _BITS_PER_SCALE)
    return (_FINEST_CELL_BITS + _BITS_PER_SCALE * F.greatest(scale, F.lit(0))).cast(
        "int"
    )


def _epoch_day(seconds_col: str) -> Column:
    return F.floor(F.col(seconds_col) / SECONDS_PER_DAY)


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
