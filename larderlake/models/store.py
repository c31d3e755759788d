"""Model persistence. Each model is saved as a directory of tables that can be queried with SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.sources.lake import resolve_output_dir, publish
from larderlake.sources.tables import Table

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 2, 26)


class ModelStore:
    """Storage for the parameters, predictions and evaluation metrics of the model ``name``."""

    def __init__(
        self, spark: SparkSession, name: str, out_dir: str | None = None
    ) -> None:
        self.spark, self.name = spark, name
        self.path = f"{resolve_output_dir(spark, out_dir)}/{name}"

    def save(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite one of the model's tables and return the saved data."""
        return publish(df, table_name, self.path)

    def load(self, table_name: str) -> DataFrame:
        return Table(self.spark, f"{self.path}/{table_name}").read()

    def save_predictions(self, df: DataFrame) -> DataFrame:
        return self.save("predictions", df)

    def save_numbers(self, table_name: str, values: Mapping[str, float | None]) -> None:
        columns = [
            F.lit(value).cast("double").alias(name) for name, value in values.items()
        ]
        self.save(table_name, self.spark.range(0, 1, numPartitions=1).select(columns))

    def load_numbers(self, table_name: str) -> dict[str, float | None]:
        return self.load(table_name).first().asDict()

    def report_quality(self, metrics: DataFrame) -> None:
        """Save and log the single-row ``metrics`` DataFrame."""
        self.save("quality", metrics)
        log.info("quality of %s: %s", self.name, self.load_numbers("quality"))
