"""Tests for column expressions, using Python's decimal, datetime and hashlib as references."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from larderlake.functions import money, text_formats, times
from larderlake.functions.columns import (
    all_matching_labels,
    empty_to_null,
    first_matching_label,
)
from larderlake.functions.privacy import mask
from tests.builders import make_df
from tests.support import collect_tuples


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results."""
    df = make_df(spark, f"x {data_type}", ([value] for value in values))
    return [result for (result,) in collect_tuples(df.select(expression))]


def assert_maps(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def stored(number: Decimal) -> Decimal | None:
    if abs(number) >= Decimal("99999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_double_to_decimal_rounds_from_shortest_repr(spark):
    rng = random.Random(1)
    values = [
        16.665,
        1.005,
        -1.005,
        0.1 + 0.2,
        -0.0,
        99999999.99,
        99999999.995,
        1e8,
        1e300,
    ]
    values += [math.nan, math.inf, -math.inf]
    values += [round(rng.uniform(-500, 500), rng.randrange(5)) for _ in range(2000)]
    expected = [stored(Decimal(repr(x))) if math.isfinite(x) else None for x in values]
    assert evaluate(spark, money.double_to_decimal("x"), values, "double") == expected


def test_line_amounts_are_exact(spark):
    rng = random.Random(2)
    lines = [(2**31 - 1, 9_999_999_999, 99_999), (1, 1, 5_000), (-1, 1, 5_000)]
    lines += [
        (rng.randint(-3, 50), rng.randrange(100_000), rng.randint(-500, 12_000))
        for _ in range(2000)
    ]
    price = money.from_cents("price").cast("decimal(10,2)")
    percent = money.from_cents("percent").cast("decimal(5,2)")
    amounts_df = make_df(spark, "qty int, price bigint, percent bigint", lines).select(
        money.net_price(F.col("qty"), price, percent),
        money.discount_amount(F.col("qty"), price, percent),
    )
    assert collect_tuples(amounts_df) == [
        tuple(
            stored(Decimal(qty * cents * bps) / 10**6)
            for bps in (10_000 - discount, discount)
        )
        for qty, cents, discount in lines
    ]


def test_ratios_round_half_away_from_zero_and_return_null_for_zero_divisor(spark):
    expected = {
        32: Decimal("0.0313"),
        -32: Decimal("-0.0313"),
        3: Decimal("0.3333"),
        0: None,
    }
    assert_maps(spark, money.exact_ratio(F.lit(1), "x", 4), expected, "bigint")
    assert_maps(
        spark, money.ratio(F.lit(1), "x"), {3: 1 / 3, 0: None, None: None}, "bigint"
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09 00:00:00",
        "2024",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_maps(spark, times.parse_date("x"), expected)


def test_parse_timestamp_uses_utc_and_requires_seconds_by_default(spark):
    invalid = [
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10T10:00:00",
        "2024-03-10",
    ]
    invalid += [
        "2024-03-10 10:00:00.5",
        "2024-03-10 10:00:00Z",
        "2024-03-10 10:00:00\n",
        None,
    ]
    # This timestamp falls in a daylight saving gap in the session time zone.
    expected = {
        "2024-03-10 02:30:05": datetime(2024, 3, 10, 2, 30, 5),
        **dict.fromkeys(invalid),
    }
    assert_maps(
        spark, times.parse_timestamp("x"), {**expected, "2024-03-10 10:07": None}
    )
    expected["2024-03-10 10:07"] = datetime(2024, 3, 10, 10, 7)
    assert_maps(spark, times.parse_timestamp("x", seconds_optional=True), expected)


def test_date_parts_use_utc(spark):
    parts = (times.utc_date, times.utc_hour, times.utc_week, times.utc_month)
    df = make_df(spark, "x string", [["2024-04-01 00:00:00"], ["1969-12-31 23:59:59"]])
    assert collect_tuples(
        df.select(*(part(times.parse_timestamp("x")) for part in parts))
    ) == [
        (date(2024, 4, 1), 0, date(2024, 4, 1), date(2024, 4, 1)),
        (date(1969, 12, 31), 23, date(1969, 12, 29), date(1969, 12, 1)),
    ]


def test_minutes_between_rounds_to_two_decimal_places(spark):
    seconds = range(-200, 4000)
    minutes = times.minutes_between(
        F.timestamp_seconds(F.lit(0)), F.timestamp_seconds("x")
    )
    expected = [float(stored(Decimal(second) / 60)) for second in seconds]
    assert evaluate(spark, minutes, seconds, "bigint") == expected


def test_mask_returns_salted_sha256_without_normalizing_input(spark):
    # The email address and salt are synthetic.
    texts = ["ann@example.org", " ANN@example.org", "", "é"]
    for salt in ("", "pepper"):
        expected = {
            text: hashlib.sha256((salt + text).encode()).hexdigest() for text in texts
        }
        assert_maps(spark, mask("x", salt), {**expected, None: None})


def test_empty_to_null_converts_only_empty_strings(spark):
    assert_maps(spark, empty_to_null("x"), {"": None, " ": " ", "a": "a", None: None})


def test_labels_treat_null_conditions_as_false(spark):
    rules = {"big": F.col("x") > 9, "positive": F.col("x") > 0}
    assert_maps(
        spark,
        first_matching_label(rules, "rest"),
        {10: "big", 1: "positive", None: "rest"},
        "int",
    )
    assert_maps(
        spark,
        all_matching_labels(rules),
        {10: ["big", "positive"], 0: [], None: []},
        "int",
    )


def test_csv_fields_respect_quotes_and_trailing_commas(spark):
    expected = {
        'a,"b,c",': ["a", "b,c", ""],
        '"",x': ["", "x"],
        " a": [" a"],
        ",,": ["", "", ""],
    }
    assert_maps(spark, text_formats.csv_fields("x"), expected)
    counts = {text: len(fields) for text, fields in expected.items()}
    assert_maps(spark, text_formats.csv_field_count("x"), counts)


def test_is_json_requires_exactly_one_standard_json_value(spark):
    valid = ["[]", ' {"a": [1]}\n', "7"]
    invalid = [
        "",
        '[{"a": 1}',
        "[] []",
        "{},{}",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_maps(spark, text_formats.is_json("x"), expected)
