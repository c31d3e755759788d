"""Landing folders, file formats and schemas of the four source datasets."""

from __future__ import annotations

from dataclasses import dataclass

LOAD_DATE = "_ingested_date"
SOURCE_FILE = "_source_file"


@dataclass(frozen=True, eq=False)
class Dataset:
    """Definition of a source dataset, from its landing folder to its silver table.

    ``types`` maps each data column to its declared SQL type, in file order; the first column is
    the business key. ``converted`` lists the columns that silver parses or casts to a narrower
    type, which may lose the raw value.
    """

    name: str
    folder: str
    file_format: str
    types: dict[str, str]
    converted: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def number_columns(self) -> list[str]:
        return [
            column for column, data_type in self.types.items() if data_type != "string"
        ]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def bronze_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_columns(self) -> list[str]:
        return [*self.columns, LOAD_DATE, SOURCE_FILE]

    @property
    def bronze_schema(self) -> str:
        return f"{self.schema}, {LOAD_DATE} date, {SOURCE_FILE} string"

    def is_plain_id(self, column: str) -> bool:
        """Return whether the column is an ID with the same value in bronze and silver."""
        return column.endswith("_id") and column not in self.converted


# The folders, formats and schemas that the source systems deliver.
ORDERS = Dataset(
    name="orders",
    folder="orders",
    file_format="csv",
    types={
        "order_id": "string",
        "customer_id": "string",
        "order_date": "string",
        "city": "string",
        "payment_mode": "string",
        "status": "string",
    },
    converted=("customer_id", "order_date"),
)

ORDER_ITEMS = Dataset(
    name="order_items",
    folder="order_items",
    file_format="csv",
    types={
        "item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "qty": "int",
        "unit_price": "double",
        "discount_pct": "double",
    },
    converted=("unit_price", "discount_pct"),
)

DELIVERY_LOGS = Dataset(
    name="delivery_logs",
    folder="delivery",
    file_format="csv",
    types={
        "delivery_id": "string",
        "order_id": "string",
        "rider_id": "string",
        "pickup_time": "string",
        "delivery_time": "string",
        "zone": "string",
        "distance_km": "double",
        "status": "string",
    },
    converted=("pickup_time", "delivery_time", "distance_km"),
)

CUSTOMERS = Dataset(
    name="customers",
    folder="customers",
    file_format="json",
    types={
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "registered_on": "string",
        "loyalty_points": "int",
    },
    converted=("registered_on",),
)

DATASETS = (ORDERS, ORDER_ITEMS, DELIVERY_LOGS, CUSTOMERS)
CSV_DATASETS = tuple(dataset for dataset in DATASETS if dataset.file_format == "csv")
