"""Storage layout of the data lake's tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from larderlake.datasets import Dataset
from larderlake.runtime import new_scratch_path
from larderlake.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    """The root directories of a lake's four layers, and the file format of its tables."""

    spark: SparkSession
    landing_root: str
    bronze_root: str
    silver_root: str
    gold_root: str
    file_format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake with all four layer directories directly under ``root``."""
        return cls(
            spark,
            *(f"{root}/{layer}" for layer in ("landing", "bronze", "silver", "gold")),
        )

    @classmethod
    def for_output(cls, spark: SparkSession, out_dir: str | None = None) -> Lake:
        """Return a lake at ``out_dir`` or a new scratch path, with its own empty landing folder."""
        lake = cls.at(spark, resolve_output_dir(spark, out_dir))
        return replace(lake, landing_root=new_scratch_path(spark, "landing"))

    def bronze(self, dataset: Dataset) -> Table:
        return Table(
            self.spark, f"{self.bronze_root}/{dataset.bronze_name}", self.file_format
        )

    def quarantine(self, dataset: Dataset) -> Table:
        return Table(
            self.spark, f"{self.bronze_root}/rejected_{dataset.name}", self.file_format
        )

    def withdrawn(self, dataset: Dataset) -> Table:
        return Table(
            self.spark, f"{self.bronze_root}/withdrawn_{dataset.name}", self.file_format
        )

    def silver(self, dataset: Dataset) -> Table:
        return self.derived(dataset.name)

    def derived(self, name: str) -> Table:
        """Return a silver layer table by name."""
        return Table(self.spark, f"{self.silver_root}/{name}", self.file_format)

    def merged_loads(self, dataset: Dataset) -> Table:
        return Table(self.spark, f"{self.silver_root}/{dataset.name}_merged_loads")

    def gold(self, name: str) -> Table:
        return Table(self.spark, f"{self.gold_root}/{name}", self.file_format)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new path in the shared scratch directory."""
    return out_dir or new_scratch_path(spark, "output")


def publish(
    df: DataFrame, name: str, out_dir: str | None, *, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` under ``out_dir`` with ``df`` and read it back."""
    spark = df.sparkSession
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")
    if partition_by:
        # Rebalance to avoid one small file per task and partition; large partitions still split.
        df = df.hint("rebalance", partition_by)
    table.overwrite(df, partition_by=partition_by)
    return table.read()
