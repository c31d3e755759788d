"""Tests for SimHash grouping against a brute-force, all-pairs reference implementation."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from larderlake.llm import simhash
from tests.builders import make_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

LONG_TEXT = random_text("long", 30_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "One",
            "a b c",
            "A\x0bb\r\nC",
            "É x\xa0y z w v",
            "é x y z w",
        ]
    ),
    (10, LONG_TEXT),
    (9, f"{LONG_TEXT} and a new ending"),
    (11, "again " * 40),
    (12, random_text(1, 50)),
    (12, random_text(1, 50)),
    (12, random_text(2, 50)),
    (None, random_text(2, 50)),
    (None, random_text(3, 50)),
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def reference_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_near_duplicate_groups(fingerprints, max_bits: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]
    return reference_components(fingerprints, edges)


def test_assigns_fingerprint_and_min_doc_id_of_group_to_edge_case_rows(spark):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    groups = reference_near_duplicate_groups([fp for _, fp in fingerprints], 4)
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    expected = [
        (
            doc_id,
            fp,
            min(
                (other_id for other_id, other_fp in with_ids if other_fp in groups[fp]),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    assert (10, fingerprints[8][1], 9) in expected
    docs = with_clashing_columns(documents(spark, ROWS))
    assert_same_rows(simhash.near_duplicate_groups(docs), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    result = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, ROWS))
    ).collect()
    expected = [ROWS[i] for i in (0, 3, 4, 6, 7, 9, 10, 11, 13, 15)]
    assert_same_rows([row[:2] for row in result], expected)
    assert_passed_through(result)


def test_drop_near_duplicates_avoids_shuffling_texts_with_few_duplicates(spark):
    rows = [(doc_id, random_text(doc_id % 7, 30)) for doc_id in range(10)]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_same_rows(deduped_df, rows[:7])
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_drop_near_duplicates_keeps_same_rows_with_broadcast_disabled(spark, settings):
    docs = documents(spark, ROWS + ROWS[-2:] + ROWS[:2])
    expected = collect_tuples(simhash.drop_near_duplicates(documents(spark, ROWS)))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(simhash.drop_near_duplicates(docs), expected)


@pytest.mark.parametrize(
    ("max_bits", "segment_bits", "tile_points"), [(4, 2, 8), (3, 8, 1024)]
)
def test_link_fingerprints_preserves_components_without_pair_explosion(
    spark, max_bits, segment_bits, tile_points
):
    rng = random.Random(1)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    fingerprints = seeds + [
        flip_bits(seed, rng.choice([max_bits, max_bits + 1])) for seed in seeds
    ]
    fingerprints += [flip_bits(seeds[0], 2) for _ in range(300)]
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    options = {"segment_bits": segment_bits, "tile_points": tile_points}
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = collect_tuples(
        simhash.link_fingerprints(fingerprints_df, max_bits, **options)
    )
    assert reference_components(fingerprints, edges) == reference_near_duplicate_groups(
        fingerprints, max_bits
    )
    assert len(edges) < 4 * len(fingerprints)


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_manhattan_distance_is_lower_bound_on_hamming_distance(segment_bits):
    a, b = np.random.default_rng(0).integers(0, 2**64, (2, 1000), np.uint64)
    count_diffs = simhash.segment_counts(a, segment_bits) - simhash.segment_counts(
        b, segment_bits
    )
    assert (np.abs(count_diffs).sum(axis=1) <= np.bitwise_count(a ^ b)).all()
