"""Run an audit on multiple tables and union the results into a single report."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import DATASETS, Dataset
from larderlake.operators.joins import union_all
from larderlake.sources.inputs import read_bronze


def with_table_name(table_name: str, findings: DataFrame) -> DataFrame:
    """Prepend a ``table_name`` column to the findings."""
    return findings.select(F.lit(table_name).alias("table_name"), "*")


def audit_each_table(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, Dataset], DataFrame],
    datasets: Iterable[Dataset] = DATASETS,
) -> DataFrame:
    """Run ``audit`` on each dataset's bronze table and union the findings."""
    return union_all(
        with_table_name(
            dataset.bronze_name, audit(read_bronze(spark, data_dir, dataset), dataset)
        )
        for dataset in datasets
    )
