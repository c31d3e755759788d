"""Tests for quarantine replay and JSON recovery, using intentionally malformed synthetic files."""

from __future__ import annotations

import json
from datetime import date

from larderlake.datasets import CUSTOMERS, ORDER_ITEMS, SOURCE_FILE
from larderlake.quality import recovery
from larderlake.quality.landing_checks import ingest_strictly
from tests.builders import make_df, header, write_landing_file
from tests.support import assert_same_rows, collect_tuples

DAY = date(2024, 1, 1)


def test_replay_maps_fields_by_header_name_and_loads_lines_once(lake):
    header_line = "QTY,channel,item_id,qty"
    lines = ["2,app,L1,9", header_line, "2,app", "2,app,,9", "5d,app,L2,9"]
    write_landing_file(lake, "order_items/moved.csv", header_line, *lines)
    write_landing_file(lake, "order_items/usual.csv", header(ORDER_ITEMS), "too,short")
    ingest_strictly(lake, ORDER_ITEMS, DAY)
    reasons = ["repeated_header", "field_count", "missing_key", "bad_number"]
    rejected_rows = [
        (line_no, reason, None) for line_no, reason in enumerate(reasons, start=3)
    ]
    for expected in ([(2, "loaded", 2), *rejected_rows], rejected_rows):
        outcomes_df = recovery.replay_lines(lake, ORDER_ITEMS, DAY)
        assert_same_rows(outcomes_df.select("line_no", "outcome", "qty"), expected)
        bronze_df = (
            lake.bronze(ORDER_ITEMS)
            .read()
            .select("item_id", "qty", "order_id", SOURCE_FILE)
        )
        assert_same_rows(bronze_df, [("L1", 2, None, "order_items/moved.csv")])
        assert lake.quarantine(ORDER_ITEMS).read().count() == 5


def parse_json_objects(text: str) -> list | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(obj, dict) for obj in objects) else None


def test_recovers_complete_objects_from_json_truncated_at_any_offset(spark):
    records = [
        {"name": 'A "}" \\'},
        {"more": {"tags": [{}, "]{"]}},
        {},
        {"name": "é\n"},
    ]
    full_text = json.dumps(records, indent=1)
    texts = [full_text[:end] for end in range(len(full_text) + 1)]
    texts += [f"{full_text} x", "[{}, 1, {}]", "[{} {}]", '[{}, {"a": }, {}']
    texts += ["{}", "{}, {}", "[[{}], {}"]
    expected = []
    for i, text in enumerate(texts):
        parsed_prefixes = (
            parse_json_objects(f"{text[:end]}]") for end in range(len(text), 0, -1)
        )
        parsed = parse_json_objects(text)
        objects = next(filter(None, parsed_prefixes), []) if parsed is None else parsed
        rows = list(enumerate(objects, start=1)) or [(None, None)]
        expected += [(str(i), parsed is None, *row) for row in rows]
    files = [(str(i), text) for i, text in enumerate(texts)]
    documents_df = make_df(spark, "file_path string, file_text string", files)
    actual = collect_tuples(recovery.recover_json_objects(documents_df))
    assert_same_rows(
        [(*row, text and json.loads(text)) for *row, text in actual], expected
    )


def test_recover_customers_writes_to_bronze_and_records_malformed_files(lake):
    write_landing_file(lake, "customers/marked.json", '\ufeff{"customer_id": "C1"}')
    write_landing_file(
        lake, "customers/cut.json", '\ufeff[{"customer_id": "C2"}, {"customer_id": "C'
    )
    write_landing_file(lake, "customers/lost.json", "no JSON")
    result_df = recovery.recover_customers(lake, DAY)
    assert_same_rows(
        result_df.select("customer_id", "recovered"), [("C1", False), ("C2", True)]
    )
    assert_same_rows(
        lake.bronze(CUSTOMERS).read(), result_df.select(CUSTOMERS.bronze_columns)
    )
    assert_same_rows(
        lake.derived(recovery.RECOVERED_FILES).read(),
        [(DAY, "customers/cut.json", 1), (DAY, "customers/lost.json", 0)],
    )
