"""Test hyperdimensional language profiles on synthetic languages with different alphabets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from larderlake.llm.language import (
    NgramEncoder,
    identify_languages,
    train_language_profiles,
)
from tests.builders import make_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ALPHABETS = {"one": "aeinrst", "two": "aeiklmo", "three": "αεινρστ"}


def test_bundle_equals_sum_of_rotated_letter_vector_products():
    encoder = NgramEncoder(dimensions=256)

    def encode_letter(letter: str, position: int) -> np.ndarray:
        signs = 1 - 2.0 * np.unpackbits(encoder.letter_bits(np.array([ord(letter)]), 0))
        return np.roll(signs, 8 * position)

    def reference_bundle(text: str) -> np.ndarray:
        trigrams = [text[i : i + 3] for i in range(len(text) - 2)]
        return sum(
            encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
            for a, b, c in trigrams
        )

    bundles = encoder.bundle(
        pa.array(["Anna, 42 Annas!", "é", "a"]), np.array([0, 1, 1])
    )
    assert (
        bundles
        == [
            reference_bundle(" anna annas "),
            reference_bundle(" é ") + reference_bundle(" a "),
        ]
    ).all()
    long_text = f"{random_text(1, 300)}{' la' * 700}"
    assert (
        encoder.bundle(pa.array([long_text]), np.array([0]))
        == reference_bundle(f" {long_text} ")
    ).all()


def test_predicts_nearest_language_from_full_text_or_undetermined_without_letters(
    spark,
):
    examples = [
        (lang, random_text(n, 40, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    examples += [(None, "unlabelled"), ("one", None), ("two", "")]
    profiles = train_language_profiles(
        make_df(spark, "lang string, text string", examples).coalesce(2)
    )
    mixed_text = f"{random_text(0, 2000, ALPHABETS['one'])} {random_text(0, 400_000, ALPHABETS['two'])}"
    expected = [
        (1, random_text("new", 8, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ] * 2
    expected += [(None, mixed_text, "two")]
    expected += [(2, text, "und") for text in (None, "", "4 2 ½ !")]
    docs_df = with_clashing_columns(documents(spark, [row[:2] for row in expected]))
    actual = identify_languages(docs_df, profiles).collect()
    assert_same_rows([(*row[:2], row.lang_pred) for row in actual], expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in actual
    )
    assert_passed_through(actual, "score")


def test_ties_break_alphabetically_and_empty_training_set_yields_undetermined(spark):
    tied_df = make_df(spark, "lang string, text string", [("b", "same"), ("a", "same")])
    for train_df, expected in ((tied_df, "a"), (tied_df.limit(0), "und")):
        assert (
            identify_languages(tied_df, train_language_profiles(train_df))
            .first()
            .lang_pred
            == expected
        )
