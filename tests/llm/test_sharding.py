"""Tests for resharding: optimal flows, balanced shards, file reuse and an exact round trip."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from larderlake.llm.sharding import Shards, reshard
from larderlake.llm.transfers import min_cost_flow
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that writes each row list to a Parquet file and loads them as shards."""

    def write_shards(*rows_per_file):
        shard_dir = tmp_path / "old 100% shards"
        shard_dir.mkdir()
        for i, rows in enumerate(rows_per_file):
            table = with_clashing_columns(documents(spark, rows)).toArrow()
            pq.write_table(table, shard_dir / f"part [{i}].parquet")
        return Shards.of_folder(spark, str(shard_dir))

    return write_shards


def fixed_size_rows(start_id: int, count: int) -> list[tuple[int, str]]:
    """Build ``count`` rows of ten bytes each."""
    return [(doc_id, f"{doc_id:09}") for doc_id in range(start_id, start_id + count)]


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(3, size=6)
    sinks = rng.integers(4, size=7)
    supplies = np.bincount(sources, minlength=3)
    capacities = np.bincount(sinks, minlength=4)
    costs = rng.integers(10, size=(3, 4))
    flow = min_cost_flow(supplies, capacities, costs)
    assert (flow.sum(axis=1) == supplies).all() and (
        flow.sum(axis=0) <= capacities
    ).all()
    all_assignments = np.array(list(permutations(sinks, 6)))
    assert (
        flow.min() >= 0
        and (flow * costs).sum() == costs[sources, all_assignments].sum(1).min()
    )


def test_reshard_moves_only_surplus_and_rewrites_only_split_files(
    spark, stored, tmp_path
):
    rows_per_file = [
        fixed_size_rows(0, 100),
        fixed_size_rows(100, 250),
        fixed_size_rows(350, 20),
        fixed_size_rows(370, 30),
    ]
    old = stored(*rows_per_file)
    out_dir = str(tmp_path / "new")
    new = reshard(old, [1, 1, 2], out_dir=out_dir)
    assert new.sizes().tolist() == [1000, 1000, 2000]
    assert new.moved_bytes == 1500 + 300
    assert {file.uri for file in old.files} - {file.uri for file in new.files} == {
        old.files[1].uri
    }
    assert Shards.load(spark, out_dir) == new
    assert_same_rows(new.read().select("doc_id", "text"), sum(rows_per_file, []))
    rerun = reshard(new, [1, 1, 2])
    assert (rerun.files, rerun.moved_bytes) == (new.files, 0)


def test_reshard_assigns_slots_to_edge_case_rows_and_colocates_duplicates_unless_skewed(
    stored,
):
    texts = [random_text(i % 150, 5 + i % 150 // 5) for i in range(300)]
    texts += ["hot " * 30] * 150
    rows = [
        *enumerate(texts),
        (None, None),
        (None, ""),
        (7, "é😀"),
        (7, "é😀"),
        (8, random_text(0, 600)),
    ]
    new = reshard(
        stored(rows[::3], rows[1::3] + rows[2::3]), [1] * 4, copies_together=True
    )
    assert np.ptp(new.sizes()) <= 0.02 * new.sizes().mean()
    result = new.read().collect()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert_same_rows([row[:2] for row in result], rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert_passed_through(result, "shard", "slot")
