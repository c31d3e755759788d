"""Test benchmark matching against a reference dynamic programming edit distance."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderlake.llm import decontamination
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

QUESTION = "Which river runs through the old town of Zürich?"


def edit_distance_last_row(pattern: str, text: str, first_row) -> list[int]:
    row = list(first_row)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def min_substring_edit_distance(pattern: str, text: str) -> int:
    return min(edit_distance_last_row(pattern, text, [0] * (len(text) + 1)))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=3, max_size=90), st.text("abc", max_size=120))
def test_myers_returns_min_edit_distance_and_matching_span(pattern, text):
    max_edits = len(pattern) // 2
    min_distance = min_substring_edit_distance(pattern, text)
    match = decontamination.best_match(pattern, text, max_edits)
    assert (match is None) == (min_distance > max_edits)
    if match:
        span = text[match[1] : match[2]]
        assert (
            match[0]
            == min_distance
            == edit_distance_last_row(pattern, span, range(len(span) + 1))[-1]
        )


@pytest.mark.parametrize("error_rate", [0.0, 0.03, 0.1, 0.25])
def test_piece_index_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(5)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abcdé", k=length))

    def add_noise(text: str) -> str:
        for _ in range(int(error_rate * len(text)) + rng.choice([0, 0, 1, 3])):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_string(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return (
            random_string(rng.choice([0, 9])) + text + random_string(rng.choice([0, 9]))
        )

    items = [random_string(length) for length in (20, 33, 70, 101)]
    texts = [add_noise(item) for item in items for _ in range(25)]
    benchmark = pa.table({"item_id": range(4), "text": items})
    index = decontamination.PieceIndex(benchmark, error_rate, min_chars=20)
    for text, matches in zip(texts, index.search(pa.array(texts)).to_pylist()):
        distances = {
            item_id: min_substring_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: d
            for item_id, d in distances.items()
            if d <= error_rate * len(items[item_id])
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize("chars_per_pass", [1_000_000, 60])
def test_match_offsets_refer_to_original_text(spark, chars_per_pass):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "Yes."),
        (None, random_text("item", 8)),
    ]
    benchmark_df = documents(spark, items).toDF("item_id", "text")
    reworded = "WHICH  river ran through the old-town of\nZÜRICH"
    long_text = random_text("long", 400_000)
    expected = [
        (1, f"😀 Q: {reworded}!", [(1, 5, 5 + len(reworded), 2)]),
        *[(2, f"{QUESTION} {QUESTION}", [(1, 0, len(QUESTION) - 1, 0)])] * 2,
        (
            None,
            f"{long_text} {QUESTION}",
            [(1, len(long_text) + 1, len(long_text) + len(QUESTION), 0)],
        ),
        (3, items[-1][1], [(None, 0, len(items[-1][1]), 0)]),
        *[(4, text, []) for text in (QUESTION[:24], QUESTION[24:], "Yes.", "", None)],
    ]
    docs_df = with_clashing_columns(documents(spark, [row[:2] for row in expected]))
    options = {"chars_per_pass": chars_per_pass}
    actual = decontamination.find_benchmark_items(
        docs_df, benchmark_df, **options
    ).collect()
    assert_same_rows(
        [(*row[:2], list(map(tuple, row.matches))) for row in actual], expected
    )
    clean_rows = decontamination.drop_contaminated(
        docs_df, benchmark_df, **options
    ).collect()
    assert [row.doc_id for row in clean_rows] == [4] * 5
    assert_passed_through(clean_rows)


@pytest.mark.parametrize("chars_per_pass", [1_000_000, 60])
def test_short_items_require_exact_whole_word_match(spark, chars_per_pass, caplog):
    # The questions and their misspellings are synthetic test data.
    short = "Who wrote Hamlet?"
    chinese = "请问哪一条河流穿过苏黎世这座城市的老城"
    items = [(1, short), (2, chinese), (3, QUESTION), (4, short.upper())]
    items += [(5, "Yes."), (6, "It is"), (7, "Photosynthesis")]
    benchmark_df = documents(spark, items).toDF("item_id", "text")
    expected = [
        (1, short, [(1, 0, 16, 0), (4, 0, 16, 0)]),
        (
            2,
            f"Who wrote Hamlets? WHO  wrote-Hamlet. {short}",
            [(1, 19, 36, 0), (4, 19, 36, 0)],
        ),
        (3, f"他说{chinese}呢", [(2, 2, 21, 0)]),
        (4, f"{chinese}？{QUESTION}", [(2, 0, 19, 0), (3, 20, 19 + len(QUESTION), 0)]),
        *[
            (5, text, [])
            for text in ("Who wrote", "Hamlet", "Who wrote Hamlit", f"Any{short}")
        ],
        (6, f"Yes. It is photosynthesis. {chinese[1:]}", []),
    ]
    docs_df = documents(spark, [row[:2] for row in expected])
    result_df = decontamination.find_benchmark_items(
        docs_df, benchmark_df, chars_per_pass=chars_per_pass
    )
    actual = [(*row[:2], list(map(tuple, row.matches))) for row in result_df.collect()]
    assert_same_rows(actual, expected)
    assert "too trivial" in caplog.text
