"""Replay historical data through a stream to backfill its output before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larderlake.datasets import LOAD_DATE, Dataset
from larderlake.operators.joins import union_all
from larderlake.plans.incremental import loads_between
from larderlake.runtime import run_concurrently, new_scratch_path
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import Lake
from larderlake.streaming.runner import StreamConfig


def backfill(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    start_stream: Callable[[Lake, StreamConfig], StreamingQuery],
    num_waves: int = 3,
) -> Lake:
    """Append all bronze rows of ``datasets`` to a new lake in waves, and stream each wave.

    Each wave is a range of load dates. The newest go first so that the output is useful sooner,
    which means record versions arrive out of order. The stream stops after each wave and resumes
    from its checkpoint for the next.
    """
    lake = Lake.for_output(spark)
    config = StreamConfig(new_scratch_path(spark, "stream"))
    history = {dataset: read_bronze(spark, data_dir, dataset) for dataset in datasets}
    load_dates = union_all(df.select(LOAD_DATE) for df in history.values())
    for period_filter in reversed(build_load_period_filters(load_dates, num_waves)):
        _append_wave_to_bronze(
            lake, {dataset: df.filter(period_filter) for dataset, df in history.items()}
        )
        start_stream(lake, config).awaitTermination()
    return lake


def build_load_period_filters(bronze_df: DataFrame, num_periods: int) -> list[Column]:
    """Build filters that split the load dates into ``num_periods`` equal ranges, oldest first."""
    first, last = bronze_df.agg(F.min(LOAD_DATE), F.max(LOAD_DATE)).first()
    boundaries = [
        first + (last - first) * i / num_periods for i in range(1, num_periods) if first
    ]
    return [
        loads_between(start, end) for start, end in pairwise([None, *boundaries, None])
    ]


def _append_wave_to_bronze(lake: Lake, wave: dict[Dataset, DataFrame]) -> None:
    run_concurrently(
        lake.spark, lambda dataset: lake.bronze(dataset).append(wave[dataset]), wave
    )
