"""Test tokenization and packing for lossless round trips and valid bounds on the optimum."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larderlake.llm import packing, tokens
from tests.builders import make_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = ["", " \n", "It's ΟΔΟΣ 2024!?", "e \u0301e\u0301 \u00a0 a\u2003b\x1c"]
EDGE_CASE_TEXTS += ["x<|endoftext|> 😀語"]


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [i for i, load in enumerate(loads) if load + first <= capacity]
    choices = [(*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins]
    return min(
        min_bin_count(rest, capacity, choice) for choice in [*choices, (*loads, first)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = np.bincount(
        packing.best_fit_decreasing(np.array(lengths), capacity), lengths
    )
    lower_bound = packing.bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= len(loads)
    )
    assert loads.max() <= capacity


def test_lower_bound_is_tighter_than_total_length_bound():
    assert packing.bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert packing.bin_count_lower_bound(np.repeat([70, 31], 9), 100) == 12


def test_best_fit_assigns_each_piece_to_fullest_feasible_bin():
    assert packing.best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [
        1,
        0,
        1,
        1,
    ]


def validate_and_count_sequences(spark, lengths: list[int]) -> int:
    """Pack using small partitions, validate the result and return the sequence count."""
    pieces_df = with_clashing_columns(make_df(spark, "length int", zip(lengths)))
    packed_pdf = packing.pack_sequences(
        pieces_df, 100, partition_pieces=40, min_gain=0.005
    ).toPandas()
    assert sorted(packed_pdf.length) == sorted(lengths)
    assert_passed_through(packed_pdf.to_dict("records"), "length", "offset")
    for _, group in packed_pdf.sort_values("offset").groupby("sequence_id"):
        *offsets, total = accumulate(group.length, initial=0)
        assert list(group.offset) == offsets and total <= 100
    for _, group in packed_pdf.groupby("partition_id"):
        lower_bound = packing.bin_count_lower_bound(group.length.to_numpy(), 100)
        assert set(group.gap) == {group.sequence_id.nunique() - lower_bound}
    return packed_pdf.sequence_id.nunique()


def test_small_partitions_have_low_packing_overhead(spark):
    lengths = random.Random(4).choices(range(1, 101), k=600)
    assert validate_and_count_sequences(spark, lengths) <= 1.1 * sum(lengths) / 100


def test_repacking_reduces_sequence_count_of_suboptimal_packing(spark, monkeypatch):
    def repack_spy(*args):
        packings.append(original_repack(*args))
        return packings[-1]

    packings, original_repack = [], packing._repack
    monkeypatch.setattr(packing, "_repack", repack_spy)
    num_sequences = validate_and_count_sequences(
        spark, random.Random(4).choices(range(20, 51), k=600)
    )
    assert num_sequences < packings[0].where("offset = 0").count()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        packing.pack_sequences(make_df(spark, "length int", [[length]]), 10)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_preserves_token_ids(tokenizer_dir, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    tokenizer_json = Path(tokenizer_dir, f"{name}.json").read_text("utf-8")
    encoder = tokens.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == bool(encoder.spelling) == by_word
    for texts in (
        [""],
        ["\u00a0"],
        *([*EDGE_CASE_TEXTS, random_text(seed % 3, 700)] for seed in range(5)),
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_skipping_normalizer_for_plain_words_preserves_token_ids(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, "word_bpe_49k.json").read_text("utf-8")
    latin = "".join(map(chr, range(0x21, 0x180)))
    stems = random_text(1, 5000, latin + "aeinst" * 200)
    suffixes = random_text(2, 5000, ".,!<|'s")
    text = " ".join(
        stem + suffix[4:] for stem, suffix in zip(stems.split(" "), suffixes.split(" "))
    )
    ids, _ = tokens.TextEncoder(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, "a " * 63, "a " * 64]),
        (None, random_text(1, 5000)),
        (1, ""),
    ]
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    docs_df = with_clashing_columns(documents(spark, rows))
    packed_df = packing.pack_sequences(
        tokens.tokenize(docs_df, tokenizer_path, max_tokens=64), 64
    )
    assembled = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    pieces = packed_df.collect()
    assert_same_rows(
        [
            (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
            for row in pieces
        ],
        expected,
    )
