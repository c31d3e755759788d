"""Read access to the silver tables of a data directory, used by the reports."""

from __future__ import annotations

from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession

from larderlake.datasets import CUSTOMERS, DELIVERY_LOGS, ORDER_ITEMS, ORDERS, Dataset
from larderlake.operators.dedup import deduplicate_by_key
from larderlake.operators.upsert import read_keyed_table
from larderlake.plans import conform
from larderlake.sources.inputs import read_bronze
from larderlake.sources.lake import Lake


class SilverViews:
    """Silver tables read from ``data_dir`` if stored there, otherwise derived lazily from bronze.

    ``loads`` is an optional filter on the load metadata columns. When it is given, the tables are
    always derived from the matching bronze rows.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, loads: Column | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._loads = loads

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Return the underlying bronze rows, applying the load filter if set."""
        df = read_bronze(self._spark, self._data_dir, dataset)
        return df if self._loads is None else df.filter(self._loads)

    def of(self, dataset: Dataset) -> DataFrame:
        """Return the silver table for ``dataset``."""
        return getattr(self, dataset.name)

    def ids(self, dataset: Dataset) -> DataFrame:
        """Return the table's leading id columns that silver passes through unchanged.

        Deduplication breaks ties in column order, so later columns can't affect which ids are kept.
        Pruning them avoids most of the scan and shuffle.
        """
        id_cols = list(takewhile(dataset.is_plain_id, dataset.columns))
        if (df := self._stored(dataset)) is None:
            df = deduplicate_by_key(self.bronze(dataset), [dataset.key], id_cols)
        return df.select(id_cols)

    @cached_property
    def customers(self) -> DataFrame:
        return self._alone(CUSTOMERS)

    @cached_property
    def delivery_logs(self) -> DataFrame:
        return self._alone(DELIVERY_LOGS)

    @cached_property
    def order_items(self) -> DataFrame:
        return self._alone(ORDER_ITEMS)

    @cached_property
    def order_headers(self) -> DataFrame:
        """The orders without their totals, which avoids reading the lines."""
        return self._alone(ORDERS).drop(*conform.ORDER_TOTALS)

    @cached_property
    def orders(self) -> DataFrame:
        if (stored := self._stored(ORDERS)) is not None:
            return stored
        return conform.attach_totals(
            self.order_headers, conform.aggregate_line_totals(self.order_items)
        )

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """The lines of delivered orders, each with its order's customer, timestamp and city."""
        return conform.delivered_lines(self.order_items, self.order_headers)

    @cached_property
    def delivered_products(self) -> DataFrame:
        """Like :attr:`delivered_lines`, but with the line columns pruned to ids only."""
        return conform.delivered_lines(self.ids(ORDER_ITEMS), self.order_headers)

    def _alone(self, dataset: Dataset) -> DataFrame:
        if (stored := self._stored(dataset)) is not None:
            return stored
        return conform.STANDALONE_CONFORMERS[dataset](self.bronze(dataset))

    def _stored(self, dataset: Dataset) -> DataFrame | None:
        table = Lake.at(self._spark, self._data_dir).silver(dataset)
        if self._loads is None and table.exists():
            return read_keyed_table(table).drop(conform.RAW_VALUES)
        return None
