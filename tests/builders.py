"""Build bronze rows, landing files and complete data directories for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larderlake.datasets import DATASETS, LOAD_DATE, SOURCE_FILE, Dataset
from larderlake.sources.lake import Lake

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_SCHEMAS = {
    **{dataset.bronze_name: dataset.bronze_schema for dataset in DATASETS},
    "landing_csv_lines": "file_path string, line_no bigint, line_text string",
    "landing_json_files": "file_path string, file_text string",
    "erasure_requests": "request_id bigint, customer_id string, requested_on date",
}


def raw(loaded: str = "2024-01-01", file: str = "a.csv", **values) -> dict:
    """Build a bronze row. Unspecified columns are null."""
    return {**values, LOAD_DATE: date.fromisoformat(loaded), SOURCE_FILE: file}


def order(order_id: str | None, loaded: str = "2024-01-01", **values) -> dict:
    """Build a valid, delivered bronze order, with overrides from ``values``."""
    defaults = {
        "order_date": "2024-01-01 10:00:00",
        "city": "Avonby",
        "status": "delivered",
    }
    return raw(loaded, order_id=order_id, **{**defaults, **values})


def line(
    item_id: str | None, order_id: str | None, loaded: str = "2024-01-01", **values
) -> dict:
    """Build a bronze order line for one unit at 10.00, with overrides from ``values``."""
    defaults = {"product_id": "P1", "qty": 1, "unit_price": 10.0, "discount_pct": 0.0}
    return raw(loaded, item_id=item_id, order_id=order_id, **{**defaults, **values})


def delivery_attempt(
    delivery_id: str | None, loaded: str = "2024-01-01", **values
) -> dict:
    """Build a successful 30-minute bronze delivery attempt, with overrides from ``values``."""
    times = {
        "pickup_time": "2024-01-01 10:00:00",
        "delivery_time": "2024-01-01 10:30:00",
    }
    return raw(
        loaded, delivery_id=delivery_id, **{**times, "status": "success", **values}
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema of primitive types."""
    names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        _arrow_table(schema, (dict(zip(names, row)) for row in rows))
    )


def make_bronze_df(spark: SparkSession, dataset: Dataset, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_arrow_table(dataset.bronze_schema, rows))


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            _arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_data_dir(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in _SCHEMAS
    }


def write_landing_file(lake: Lake, relative_path: str, *lines: str) -> None:
    """Write a file to the lake's landing directory."""
    path = Path(lake.landing_root, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")


def header(dataset: Dataset) -> str:
    return ",".join(dataset.columns)


def archived_lines(file_path: str, *lines: str) -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def _arrow_table(schema: str, rows) -> pa.Table:
    fields = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )
