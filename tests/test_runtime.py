"""Tests for scratch storage and concurrent execution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from larderlake import runtime


def get_stage_folder(materialized_df) -> Path:
    return Path(unquote(urlparse(materialized_df.inputFiles()[0]).path)).parent


def test_materialize_writes_to_checkpoint_dir_and_collects_metrics(spark):
    materialized_df, metrics = runtime.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert get_stage_folder(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (materialized_df.count(), metrics) == (5, {"total": 10})


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_short_lived_stages_deletes_only_data_materialized_in_scope(spark):
    outer_dir = get_stage_folder(runtime.materialize(spark.range(1)))
    with runtime.short_lived_stages(spark):
        inner_dir = get_stage_folder(runtime.materialize(spark.range(1)))
    assert outer_dir.exists() and not inner_dir.exists()


def test_release_deletes_files_only_for_original_materialized_dataframe(spark):
    materialized_df = runtime.materialize(spark.range(1))
    stage_dir = get_stage_folder(materialized_df)
    runtime.release_materialized(
        materialized_df.select("id"), spark.read.parquet(str(stage_dir))
    )
    assert stage_dir.exists()
    runtime.release_materialized(materialized_df, materialized_df)
    assert not stage_dir.exists()


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]
