"""Tests for interval, running total and comparison operators against brute-force results."""

from __future__ import annotations

import math
import random
import statistics
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from larderlake.operators import cumulative, intervals
from larderlake.operators.compare import count_differences
from larderlake.operators.joins import join_null_safe
from tests.builders import make_df
from tests.support import assert_same_rows

HOUR, DAY = 3_600, 86_400


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    """Generate intervals near the epoch. Many are adjacent or share a start; two span years."""
    rng = random.Random(6)
    rows = [("a", -5 * DAY, 900 * DAY), ("b", 30 * DAY, 9000 * DAY)]
    for _ in range(300):
        start = rng.randrange(-400, 800) * HOUR + rng.choice([0, 0, 1])
        duration = rng.choice([1, HOUR, HOUR, 2 * HOUR, 5 * HOUR, 50 * HOUR])
        rows.append((rng.choice("abbc"), start, start + duration))
    return [
        (key, span_id, start, end) for span_id, (key, start, end) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def span_frame(spark, spans):
    return make_df(spark, "key string, id int, start bigint, end bigint", spans)


def test_sessions_merge_across_day_boundaries(spans, span_frame):
    sessions = []
    for key, start, end in sorted((key, start, end) for key, _, start, end in spans):
        if not sessions or sessions[-1][0] != key or start - sessions[-1][2] > HOUR:
            sessions.append([key, start, start, 0, 0])
        _, session_start, session_end, active_seconds, count = sessions[-1]
        active_seconds += max(end - max(start, session_end), 0)
        sessions[-1] = [
            key,
            session_start,
            max(session_end, end),
            active_seconds,
            count + 1,
        ]
    input_df = span_frame.withColumn("count", F.lit(1))
    assert_same_rows(
        intervals.merge_into_sessions(input_df, "key", HOUR, ["count"]), sessions
    )


def test_overlapping_pairs_are_found_exactly_once(spans, span_frame):
    expected = [
        (left[1], right[1])
        for left, right in combinations(spans, 2)
        if left[0] == right[0] and left[2] < right[3] and right[2] < left[3]
    ]
    id_exprs = ["least(earlier.id, later.id)", "greatest(earlier.id, later.id)"]
    assert_same_rows(
        intervals.find_overlapping_pairs(span_frame, "key", "id").selectExpr(id_exprs),
        expected,
    )


def test_daily_peak_concurrency_includes_open_intervals_from_previous_days(
    spans, span_frame
):
    expected = []
    for key, day in {(key, start // DAY) for key, _, start, _ in spans}:
        key_spans = [
            (start, end) for span_key, _, start, end in spans if span_key == key
        ]
        starts = [start for start, _ in key_spans if start // DAY == day]
        concurrency = {
            ts: sum(start <= ts < end for start, end in key_spans)
            for ts in [day * DAY, *starts]
        }
        peak_at = max(sorted(concurrency), key=concurrency.get)
        expected.append((key, day, len(starts), concurrency[peak_at], peak_at))
    assert_same_rows(
        intervals.compute_daily_peak_concurrency(span_frame, "key"), expected
    )


def test_quantiles_are_exact_across_blocks_and_ties(spark):
    rng = random.Random(7)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(1000)],
        "tied": [7] * 90 + list(range(11)),
        "pair": [1, 10**9],
        None: [3],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts_df = (
        make_df(spark, "key string, value int", rows).groupBy("key", "value").count()
    )
    percentiles = (1, 50, 90, 99)
    histogram = cumulative.cumulative_histogram(counts_df, ["key"]).groupBy("key")
    assert_same_rows(
        histogram.agg(cumulative.median(), *map(cumulative.percentile, percentiles)),
        [
            (
                key,
                float(statistics.median(values)),
                *(
                    sorted(values)[math.ceil(len(values) * p / 100) - 1]
                    for p in percentiles
                ),
            )
            for key, values in groups.items()
        ],
    )


def test_running_totals_accumulate_across_blocks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = list(range(299, -1, -1))
    order_by = [F.desc("id")]
    blocks_df = cumulative.assign_range_blocks(spark.range(len(values)), order_by)
    assert blocks_df.select(cumulative.BLOCK).distinct().count() > 1
    assert_same_rows(
        cumulative.add_running_totals(blocks_df, [], order_by, ["id"]),
        [
            (value, cumsum, sum(values))
            for value, cumsum in zip(values, accumulate(values))
        ],
    )


def test_count_differences_counts_duplicates_and_treats_nulls_as_equal(spark):
    left_df = make_df(spark, "x string", [["a"], ["a"], ["a"], [None], ["b"]])
    right_df = make_df(spark, "x string", [["a"], [None], ["b"], ["b"]])
    assert_same_rows(count_differences(left_df, right_df), [(5, 4, 1, 2)])
    assert_same_rows(
        count_differences(left_df, left_df.union(right_df)), [(5, 9, 4, 0)]
    )


def test_overlapping_pairs_for_hot_key_are_distributed_across_partitions(spark):
    trips_df = spark.range(600).selectExpr(
        "'rider' AS key", "id", "id AS start", "id + 900 AS end"
    )
    pairs_df = intervals.find_overlapping_pairs(trips_df, "key", "id", tile_rows=16)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 599 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_null_safe_full_join_returns_each_key_once(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("left", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3), ("right", 4)])
    expected = [(None, 1, 3), ("left", 2, None), ("right", None, 4)]
    assert_same_rows(join_null_safe(left_df, right_df, ["key"], "full"), expected)
