"""Tests for reading landing files. All files are synthetic; many are intentionally malformed."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from larderlake.datasets import CUSTOMERS, LOAD_DATE, ORDER_ITEMS, ORDERS, SOURCE_FILE
from larderlake.plans.bronze import ARCHIVE_LOAD_DATE, ingest
from larderlake.quality.landing_checks import (
    csv_header_check,
    ingest_strictly,
    json_file_check,
)
from larderlake.sources.landing import read_landing, read_lines
from larderlake.streaming.layers import start_ingest
from larderlake.streaming.runner import StreamConfig
from tests.builders import header, write_landing_file
from tests.support import assert_same_rows


def test_csv_fields_map_by_position_and_invalid_values_become_null(spark, lake):
    write_landing_file(
        lake,
        "order_items/a.csv",
        "",
        "any,header",
        'L1,O1,P1,"Oats, 1 kg", Pantry ,2,1.5,0',
        "  ",
        'L2,"",P1,a\\b,,2.5,"12,50",7%',
        "L3,O1",
        "L4,O1,P1,n,c,2147483648,3,4,surplus",
    )
    assert_same_rows(
        read_landing(spark, lake.landing_root, ORDER_ITEMS).drop(SOURCE_FILE),
        [
            ("L1", "O1", "P1", "Oats, 1 kg", " Pantry ", 2, 1.5, 0.0),
            ("L2", None, "P1", "a\\b", None, None, None, None),
            ("L3", "O1", None, None, None, None, None, None),
            ("L4", "O1", "P1", "n", "c", None, 3.0, 4.0),
        ],
    )


def ingest_streaming(lake, dataset, load_date):
    stream_config = StreamConfig(f"{lake.gold_root}/progress")
    start_ingest(lake, stream_config, dataset, load_date).awaitTermination()


@pytest.mark.parametrize("load", [ingest, ingest_strictly, ingest_streaming])
def test_ingest_modes_parse_extra_fields_invalid_numbers_and_tabs_consistently(
    lake, load
):
    prices = {
        "5d": None,
        "10f": None,
        "0x1p3": None,
        "Inf": None,
        "NaN": None,
        "1e999": None,
    }
    prices |= {"٥": None, "-1.5e1": -15.0, ".5": 0.5}
    lines = [f"{text},O,P,n,c,1,{text},0" for text in prices]
    lines += [
        "wide,O,P,n,c,1,2,0" + ",x" * 30_000,
        'quoted,O,P,"n,",c,1,3,0' + ',"x"' * 30_000,
    ]
    write_landing_file(
        lake, "order_items/a.csv", " ", header(ORDER_ITEMS), *lines, "\t\t"
    )
    load(lake, ORDER_ITEMS, date(2024, 1, 1))
    bronze_df = lake.bronze(ORDER_ITEMS).read().select("item_id", "unit_price")
    if load is ingest_strictly:
        assert_same_rows(bronze_df, [("-1.5e1", -15.0), (".5", 0.5)])
        reason_counts_df = lake.quarantine(ORDER_ITEMS).read().groupBy("reason").count()
        assert_same_rows(reason_counts_df, [("bad_number", 7), ("field_count", 3)])
    else:
        assert_same_rows(
            bronze_df, [*prices.items(), ("wide", 2.0), ("quoted", 3.0), ("\t\t", None)]
        )


@pytest.mark.parametrize("load", [ingest, ingest_strictly, ingest_streaming])
def test_byte_order_mark_is_ignored(lake, load):
    write_landing_file(
        lake, "customers/a.json", '\ufeff[{"customer_id": "C1"}, {"customer_id": "C2"}]'
    )
    write_landing_file(lake, "customers/blank.json", "\ufeff")
    load(lake, CUSTOMERS, date(2024, 1, 1))
    assert_same_rows(
        lake.bronze(CUSTOMERS).read().select("customer_id"), [["C1"], ["C2"]]
    )


def test_header_is_detected_in_any_file_split(spark, lake, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    keys = [f"O{i}" for i in range(300)]
    write_landing_file(lake, "orders/a.csv", *[" "] * 400, header(ORDERS), *keys)
    write_landing_file(lake, "orders/b.csv", "\t", header(ORDERS))
    orders_df = read_landing(spark, lake.landing_root, ORDERS).select("order_id")
    assert_same_rows(orders_df, [[key] for key in (*keys, "order_id")])


def test_json_fields_map_by_exact_name_and_malformed_file_yields_one_null_row(
    spark, lake
):
    write_landing_file(
        lake,
        "customers/array.json",
        '[{"loyalty_points": "12", "phone": 5550100, "customer_id": "C1"},',
        ' {"customer_id": "C2", "Phone": "x", "loyalty_points": 7, "more": {"phone": "y"}}]',
    )
    write_landing_file(
        lake, "customers/bare.json", '{"customer_id": "C\\u00e9", "phone": ""}'
    )
    write_landing_file(
        lake, "customers/cut.json", '[{"customer_id": "C4"}, {"customer_id"'
    )
    write_landing_file(lake, "customers/empty.json", "[]")
    write_landing_file(lake, "customers/blank.json", " ", "")
    customers_df = read_landing(spark, lake.landing_root, CUSTOMERS)
    assert_same_rows(
        customers_df.select("customer_id", "phone", "loyalty_points", SOURCE_FILE),
        [
            ("C1", "5550100", None, "customers/array.json"),
            ("C2", None, 7, "customers/array.json"),
            ("Cé", "", None, "customers/bare.json"),
            (None, None, None, "customers/cut.json"),
        ],
    )


def test_ingest_appends_rows_with_load_date_and_source_file(lake):
    file_path = "orders/hub@é 1/50% + more.csv"
    assert ingest(lake, ORDERS, date(2024, 1, 1)) == 0
    write_landing_file(lake, file_path, header(ORDERS), "O1", "O1")
    assert ingest(lake, ORDERS, date(2024, 1, 2)) == 2
    table = lake.bronze(ORDERS)
    today = datetime.now(timezone.utc).date()
    ingest(lake, ORDERS, tag="last")

    first_load_df = table.read(partitions=[date(2024, 1, 2)]).select(
        LOAD_DATE, SOURCE_FILE
    )
    assert_same_rows(first_load_df, [(date(2024, 1, 2), file_path)] * 2)
    is_latest_load = sorted(row[LOAD_DATE] >= today for row in table.read().collect())
    assert is_latest_load == [False, False, True, True]


def test_line_numbers_are_preserved_across_file_splits(spark, lake, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "orders/long.csv": ["x" * (n % 7) for n in range(500)],
        "orders/short.csv": ["a", "b"],
    }
    for path, lines in files.items():
        write_landing_file(lake, path, *lines)
    assert_same_rows(
        read_lines(spark, lake.landing_root, ORDERS),
        [
            (path, *numbered)
            for path, lines in files.items()
            for numbered in enumerate(lines, 1)
        ],
    )


def test_strict_ingest_loads_or_quarantines_each_record_exactly_once(lake):
    valid_line = "L1,O1,P1,n,c,1,2.5,"
    invalid_lines = [
        header(ORDER_ITEMS),
        f"{valid_line},",
        ",O1,P1,n,c,1,2.5,0",
        "L2,O1,P1,n,c,one,2.5,0",
    ]
    write_landing_file(
        lake, "order_items/a.csv", header(ORDER_ITEMS), valid_line, "", *invalid_lines
    )
    write_landing_file(lake, "order_items/b.csv", "item_id", valid_line)
    for expected in (1, 0):
        assert (
            ingest_strictly(lake, ORDER_ITEMS, date(2024, 1, 1), tag="once") == expected
        )
    assert_same_rows(
        lake.bronze(ORDER_ITEMS).read().select("item_id", "qty"), [("L1", 1)]
    )
    reasons = ["repeated_header", "field_count", "missing_key", "bad_number"]
    assert_same_rows(
        lake.quarantine(ORDER_ITEMS).read().select("line_no", "reason"),
        [*enumerate(reasons, start=4), (2, "bad_header")],
    )


def test_file_checks_read_lake_landing_directory(spark, lake, lake_dir):
    write_landing_file(lake, "orders/a.csv", ",".join(reversed(ORDERS.columns)), "x")
    write_landing_file(
        lake,
        "customers/a.json",
        '{"name": 1, "name": "Ann", "phone": 1, "b": 1, "B": 2}',
    )
    write_landing_file(lake, "customers/b.json", '[{"name": 1, "name": "Ann"}]')
    write_landing_file(lake, "customers/c.json", '["{}"]')
    assert_same_rows(
        csv_header_check(spark, lake_dir), [("orders/a.csv", "reordered", 0, 0, 1)]
    )
    assert_same_rows(
        json_file_check(spark, lake_dir),
        [
            ("customers/a.json", True, 1, 1, 1, "B,b"),
            ("customers/b.json", True, 1, 1, 0, ""),
            ("customers/c.json", False, None, None, None, None),
        ],
    )
