"""Running totals and exact quantiles that avoid processing a whole group in one task.

A plain window sorts each group in a single task. Here each group is split into ordered blocks that
are accumulated independently, and the group-wide window sees only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.functions.columns import ColumnOrName, as_column
from larderlake.operators.joins import join_null_safe
from larderlake.runtime import materialize

BLOCK = "_block"
VALUES_PER_BLOCK = 65_536


def assign_value_blocks(df: DataFrame, value_col: ColumnOrName) -> DataFrame:
    """Assign rows to bounded-size blocks by an ascending integer that is unique within its group."""
    return df.withColumn(BLOCK, F.floor(as_column(value_col) / VALUES_PER_BLOCK))


def assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Assign rows to similarly sized blocks by range partitioning on any sort order.

    The result is materialized so that a retry can't change the block boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
    )


def add_running_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``running_<name>`` and the group's ``total_<name>`` for each of ``sum_cols``.

    ``blocks`` comes from :func:`assign_value_blocks` or :func:`assign_range_blocks`.
    """
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        blocks.groupBy(*keys, BLOCK)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            BLOCK,
            *(
                F.sum(name).over(preceding_blocks).alias(f"running_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(name).over(block_window)
        for name in sum_cols
    }
    return (
        join_null_safe(blocks, offsets, [*keys, BLOCK])
        .withColumns(running_totals)
        .drop(BLOCK)
    )


def cumulative_histogram(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``running_count`` and ``total_count`` to the ``count`` of each group's integer ``value``.

    Pre-aggregating by value collapses any number of ties into a single row.
    """
    return add_running_totals(
        assign_value_blocks(counts, "value"), keys, ["value"], ["count"]
    )


def value_at(rank_fn: Callable[[Column], Column]) -> Column:
    """Aggregate a cumulative histogram to the value at the 1-based rank ``rank_fn(total_count)``."""
    reaches_rank = F.col("running_count") >= rank_fn(F.col("total_count"))
    return F.min(F.when(reaches_rank, F.col("value")))


def percentile(percent: int) -> Column:
    """Aggregate a cumulative histogram to its exact nearest-rank percentile."""
    return value_at(lambda n: F.ceil(n * percent / 100))


def median() -> Column:
    """Aggregate a cumulative histogram to its median (the mean of the middle two for even counts)."""
    return (percentile(50) + value_at(lambda n: F.floor(n / 2) + 1)) / 2
