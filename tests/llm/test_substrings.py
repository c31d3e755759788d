"""Tests for substring deduplication against a reference that tracks every window in a set."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderlake.llm.substrings import deduplicate_substrings
from larderlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window: int) -> dict[int, tuple[int, list[bytes]]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]
    return results


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=30), st.text("abc", max_size=30), st.integers(1, 5))
def test_suffix_automaton_finds_end_of_first_match_per_window(reference, text, window):
    starts = [
        reference.find(text[i : i + window]) for i in range(len(text) - window + 1)
    ]
    expected = [start + window - 1 if start >= 0 else -1 for start in starts]
    assert SuffixAutomaton(reference).first_ends(text, window).tolist() == expected


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (20, {}),
        (20, {"broadcast_shards": 0, "shard_passages": 2, "visits_per_copy": 3}),
        (6, {"broadcast_shards": 2, "shard_passages": 3}),
    ],
    ids=["broadcast", "shuffled", "both"],
)
def test_removes_exactly_the_words_in_repeated_windows(spark, window, options):
    rng = random.Random(2)
    common_words = random_text("common", 60).split()
    long_text = random_text("long", 20_000)
    texts = [
        None,
        "",
        " \n",
        "x " * window,
        "y\t" * (window + 1),
        long_text,
        f"é {long_text}\xa0z",
        long_text[9:],
    ]
    for i in range(80):
        start = rng.randrange(30)
        length = rng.choice([window - 1, window, 30])
        shared_words = common_words[start : start + length]
        texts.append(" ".join([random_text(i, 9), *shared_words, random_text(-i, 9)]))
        texts.append("\n ".join(rng.choices("pq", [9, 1], k=40)))
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    result = deduplicate_substrings(
        documents(spark, rows), window=window, **options
    ).collect()
    actual = {
        row.doc_id: (row.n_removed, row.kept_text.encode().split()) for row in result
    }
    assert actual == reference_substring_dedup(rows, window)
    assert all(
        row.n_words == row.n_removed + len(actual[row.doc_id][1]) for row in result
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    first_text = "a b c d"
    later_text = "new\n\na b c  d e\tf"
    rows = [
        (1, first_text),
        (1, first_text),
        (None, first_text),
        (2, later_text),
        (2, later_text),
        (2, "other a b"),
    ]
    result = deduplicate_substrings(
        with_clashing_columns(documents(spark, rows)), window=3
    ).collect()
    deduped_row = (2, "new\n\ne\tf", [(1, 5)])
    assert_same_rows(
        [
            (row.doc_id, row.kept_text, list(map(tuple, row.removed_spans)))
            for row in result
        ],
        [
            (1, first_text, []),
            (1, first_text, []),
            (None, first_text, []),
            deduped_row,
            deduped_row,
            (2, "other a b", []),
        ],
    )
    assert_passed_through(result)
