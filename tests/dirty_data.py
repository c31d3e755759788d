"""Generate a small dataset with far more edge cases than real feeds contain.

All data is synthetic, including the names, addresses and malformed files. Values have low
cardinality, so that ties, duplicates, adjacent intervals and boundary values all occur. Keys are
skewed: a third of the rows in each table share one hot key.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from larderlake.datasets import CSV_DATASETS, CUSTOMERS, DATASETS, Dataset
from tests.builders import archived_lines, header, raw

_LOAD_DATES = [
    str(date(2024, 2, 1) + timedelta(days=day))
    for day in (0, 7, 14, 15, 28, 29, 43, 46, 49)
]
# These dates cover a week boundary, a month boundary and a daylight saving transition.
_EVENT_DATES = [
    "2024-01-07",
    "2024-01-31",
    "2024-02-25",
    "2024-03-03",
    "2024-03-09",
    "2024-03-10",
]
_BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-3-10 10:00:00",
    "2024-03-10T10:00:00",
    "2024-03-10 10:00:00 ",
    "2024-03-10 10:00:00\n",
    "2024-03-10 10:00",
    "0000-01-01 00:00:00",
    "1969-12-31 23:30:00",
    "2024-03-10 02:30:00",
]
_BAD_DATES = [None, "2023-02-29", "2024-01-07 00:00:00"]
_DISCOUNTS = [0.0, 10.0, 25.0, 25.004]
_BAD_NUMBERS = [
    None,
    0.0,
    -1.0,
    float("nan"),
    float("inf"),
    16.665,
    99999999.995,
    99999999.99,
]
_PLACES = [
    "Avonby",
    "Avonby",
    "Avonby",
    "avonby",
    "Avonby ",
    "Côte",
    "Côte",
    "a, b",
    "",
    None,
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(random.Random(seed))
    row_counts = {
        "orders": 500,
        "order_items": 1200,
        "delivery_logs": 500,
        "customers": 150,
    }
    tables = {
        dataset.bronze_name: [
            generator.bronze_row(dataset) for _ in range(row_counts[dataset.name])
        ]
        for dataset in DATASETS
    }
    for rows in tables.values():
        rows += generator.random.choices(rows, k=30)
    tables["landing_csv_lines"] = [
        line for dataset in CSV_DATASETS for line in generator.csv_files(dataset)
    ]
    tables["landing_csv_lines"] += archived_lines("elsewhere/a.csv", "a,b", "1,2")
    generator.random.shuffle(tables["landing_csv_lines"])
    tables["landing_json_files"] = generator.json_files()
    dates = [None, date(2024, 4, 8), date(2024, 4, 9), date(2020, 1, 1)]
    tables["erasure_requests"] = [
        {
            "request_id": key,
            "customer_id": generator.key("C", 80),
            "requested_on": generator.pick(dates),
        }
        for key in range(40)
    ]
    return tables


class _DirtyDataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.random, self.pick = rng, rng.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, edge_cases: list):
        return self.pick(edge_cases) if self.chance(0.12) else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        number = 0 if self.chance(1 / 3) else self.random.randrange(cardinality)
        return self.mostly(
            f"{prefix}{number}", [None, None, "", " ", f"{prefix.lower()}{number}"]
        )

    def instant(self) -> datetime:
        base_time = datetime.fromisoformat(f"{self.pick(_EVENT_DATES)} 21:00")
        half_hours = self.random.randrange(12)
        return base_time + timedelta(
            minutes=30 * half_hours, seconds=self.pick([0, 0, 1])
        )

    def bronze_row(self, dataset: Dataset) -> dict:
        load_date = self.pick(_LOAD_DATES)
        source_file = self.pick(["x/a", "x/B", "x/é"])
        return raw(load_date, source_file, **getattr(self, dataset.name)())

    def orders(self) -> dict:
        statuses = [
            *["delivered"] * 8,
            "returned",
            "returned",
            "cancelled",
            "Delivered",
            None,
        ]
        return {
            "order_id": self.key("O", 200),
            "customer_id": self.key("C", 60),
            "order_date": self.mostly(str(self.instant()), _BAD_TIMES),
            "city": self.pick(_PLACES),
            "payment_mode": self.pick(["cash", "debit", None]),
            "status": self.pick(statuses),
        }

    def order_items(self) -> dict:
        return {
            "item_id": self.key("L", 1500),
            "order_id": self.key("O", 120),
            "product_id": self.key("P", 12),
            "product_name": self.pick(
                ["Oats", "oats", "Oats, 1 kg", "\U0001f34e", "ｚ", None]
            ),
            "category": self.pick(["Pantry", "Drinks", "", None]),
            "qty": self.mostly(self.pick([1, 2, 3]), [None, 0, -2, 2**31 - 1]),
            "unit_price": self.mostly(
                self.pick([1.005, 2.5, 10.0, 700.01]), _BAD_NUMBERS
            ),
            "discount_pct": self.mostly(self.pick(_DISCOUNTS), [100.0, *_BAD_NUMBERS]),
        }

    def delivery_logs(self) -> dict:
        pickup_time = self.instant()
        delivery_time = pickup_time + timedelta(
            minutes=self.pick([-30, 0, 7.5, 30, 30, 60, 180, 1500])
        )
        return {
            "delivery_id": self.key("D", 600),
            "order_id": self.key("O", 100),
            "rider_id": self.key("R", 8),
            "pickup_time": self.mostly(str(pickup_time), _BAD_TIMES),
            "delivery_time": self.mostly(str(delivery_time), _BAD_TIMES),
            "zone": self.pick(_PLACES),
            "distance_km": self.mostly(self.pick([1.5, 2.675, 4200.0]), _BAD_NUMBERS),
            "status": self.pick(
                ["success", "success", "success", "failed", "in_transit", None]
            ),
        }

    def customers(self) -> dict:
        return {
            "customer_id": self.key("C", 60),
            "name": self.pick(["Ann", "Ann", 'Bo "B"\nLee', None]),
            "email": self.mostly(
                f"user{self.random.randrange(60)}@example.org", [None, ""]
            ),
            "phone": self.mostly(f"555-01{self.random.randrange(60):02}", [None, ""]),
            "city": self.pick(_PLACES),
            "registered_on": self.mostly(self.pick(_EVENT_DATES), _BAD_DATES),
            "loyalty_points": self.pick([0, 5, -1, 2**31 - 1, None]),
        }

    def csv_line(self, dataset: Dataset) -> str:
        fields = [
            self.mostly("" if value is None else str(value), ["", "7%", "12,50", "2.5"])
            for value in getattr(self, dataset.name)().values()
        ]
        fields = [
            "" if field in ("nan", "inf") else field.strip("\n") for field in fields
        ]
        fields = [
            f'"{field}"' if "," in field or self.chance(0.1) else field
            for field in fields
        ]
        malformed_lines = [
            "",
            "  ",
            header(dataset),
            ",".join(fields[:3]),
            ",".join([*fields, ""]),
        ]
        return self.mostly(",".join(fields), malformed_lines)

    def csv_files(self, dataset: Dataset) -> list[dict]:
        headers_by_file = {
            "plain.csv": [header(dataset)],
            "late header +1 100%.csv": ["", " ", header(dataset)],
            "sub/_quoted.csv": [
                ",".join(f'"{name.upper()}"' for name in dataset.columns)
            ],
            "reversed.csv": [",".join(reversed(dataset.columns))],
            "wider.csv": [f"{header(dataset)},channel,channel"],
        }
        files = {
            name: [*header_lines, *(self.csv_line(dataset) for _ in range(25))]
            for name, header_lines in headers_by_file.items()
        }
        files.update({"only header.csv": [header(dataset)], "blank.csv": ["", " "]})
        return [
            line
            for name, lines in files.items()
            for line in archived_lines(f"{dataset.folder}/{name}", *lines)
        ]

    def json_object(self) -> dict:
        schema_drift = [
            {"phone": 5550100},
            {"loyalty_points": "12"},
            {"loyalty_points": 2**31},
        ]
        schema_drift += [
            {"loyalty_points": 1.5},
            {"City": "x"},
            {"prefs": {"name": [1]}},
        ]
        record = {
            name: value for name, value in self.customers().items() if self.chance(0.95)
        }
        return {**record, **self.pick([{}, {}, {}, *schema_drift])}

    def json_files(self) -> list[dict]:
        array = json.dumps([self.json_object() for _ in range(40)], indent=2)
        texts = [
            array,
            json.dumps(self.json_object()),
            "[]",
            "",
            " \n",
            array[:-40],
            f"{array} x",
        ]
        files = {f"{CUSTOMERS.folder}/{i}.json": text for i, text in enumerate(texts)}
        files["elsewhere/a.json"] = "[1, {}]"
        return [{"file_path": path, "file_text": text} for path, text in files.items()]
