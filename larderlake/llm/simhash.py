"""Near-duplicate detection with SimHash and a range join on a segment-popcount embedding.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of a
point. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is
a lower bound on the Hamming distance between their fingerprints.

Points within distance r differ in at most r coordinates. If the coordinates are partitioned into g
groups, such points therefore share a unit cell in the grid over some g - r of the groups. The range
join searches every such grid, prunes pairs within each cell by Manhattan distance and verifies the
remaining candidates by Hamming distance. There are no false negatives; the number of grids only
trades shuffle volume against the number of comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.llm.support import (
    IDENTITY_COLUMNS,
    identity_columns,
    store,
    store_with_metrics,
)
from larderlake.llm.text import (
    Words,
    counts_to_offsets,
    map_text_chunks,
    ranges,
    splitmix64,
    iter_slices,
)
from larderlake.operators.components import connected_components
from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import release_materialized

_HASH_SEED = 42
_POINTS_PER_BATCH = 2**17
_COMPARISONS_PER_SHUFFLED_ROW = 50


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a signed long.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Each shingle is hashed with XXH64,
    and a fingerprint bit is set if a strict majority of the hashes have it set. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words hashes to zero.
    """
    return map_text_chunks(partial(_fingerprints, shingle_words=shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4, **join_options: int
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_bits`` are grouped transitively, and ``component_id``
    is the smallest id in the group. Null and empty texts share a fingerprint and therefore a group.
    Rows with a null id are grouped as usual but never supply the ``component_id``. Duplicate rows
    are preserved, and all other columns are dropped.
    """
    members = _assign_group_roots(docs, shingle_words, max_bits, join_options)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return skew_aware_join(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4, **join_options: int
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` group.

    The row with the smallest id is kept, with nulls ordered last. Selection uses only ids and
    hashes; the full rows then go through one anti-join, and only exact duplicates need ranking.
    """
    members = _assign_group_roots(docs, shingle_words, max_bits, join_options)
    doc_counts = store(
        members.groupBy("root", *IDENTITY_COLUMNS).agg(F.count("*").alias("repeats"))
    )
    sort_key = F.struct(F.isnull("doc_id"), *IDENTITY_COLUMNS)
    duplicate_keys, metrics = store_with_metrics(
        skew_aware_join(
            doc_counts,
            doc_counts.groupBy("root").agg(F.min(sort_key).alias("first")),
            "root",
        )
        .withColumn("stays", sort_key == F.col("first"))
        .filter("NOT stays OR repeats > 1")
        .select(*IDENTITY_COLUMNS, "stays"),
        repeated=F.count_if("stays"),
    )
    release_materialized(doc_counts)
    keyed_df = docs.select(F.struct("*").alias("row"), *identity_columns())
    deduped_df = skew_aware_join(
        keyed_df, duplicate_keys, IDENTITY_COLUMNS, "anti", null_safe=True
    )
    if metrics["repeated"]:
        tied_df = skew_aware_join(
            keyed_df,
            duplicate_keys.filter("stays"),
            IDENTITY_COLUMNS,
            "semi",
            null_safe=True,
        )
        deduped_df = deduped_df.unionByName(_deduplicate_by_identity(tied_df))
    return deduped_df.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_bits: int,
    *,
    segment_bits: int = 2,
    tile_points: int = 1024,
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting fingerprints within Hamming distance ``max_bits``.

    Fingerprints are deduplicated first. Each cell emits a spanning forest instead of all matching
    pairs, which yields the same connected components. Cells with more than ``tile_points`` points
    are split across tasks. Narrow segments keep the Manhattan bound tight: a point retains 45 bits
    of information with 2-bit segments, but only 19 with 8-bit segments.
    """
    if 64 % segment_bits or not 0 <= max_bits <= 64 // segment_bits - 2:
        raise ValueError(
            "segments must divide 64 bits, and outnumber max_bits by two or more"
        )
    points, metrics = store_with_metrics(fingerprints.select("fingerprint").distinct())
    grids = _build_grids(metrics["rows"], max_bits, segment_bits)
    assign_cells = partial(_assign_grid_cells, grids=grids, segment_bits=segment_bits)
    cell_points = points.mapInArrow(assign_cells, "cell long, fingerprint long")
    num_tiles = F.ceil(F.count("*") / tile_points).alias("tiles")
    skewed_cells = store(cell_points.groupBy("cell").agg(num_tiles).filter("tiles > 1"))

    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    cells = (
        skew_aware_join(cell_points, skewed_cells, "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .groupBy(
            F.xxhash64("cell", F.least(tile_id, "other"), F.greatest(tile_id, "other"))
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )
    find_edges = partial(_link_cells, max_bits=max_bits, segment_bits=segment_bits)
    edges = store(cells.mapInArrow(find_edges, "node long, parent long").distinct())
    release_materialized(points, skewed_cells)
    return edges


def segment_counts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Embed each fingerprint as a row of per-segment popcounts."""
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)
    segments = (fingerprints.view(np.uint64)[:, None] >> shifts) & (2**segment_bits - 1)
    return np.bitwise_count(segments).astype(np.int8)


def _assign_group_roots(
    docs: DataFrame, shingle_words: int, max_bits: int, join_options: dict
) -> DataFrame:
    """Return each row's identity, fingerprint and ``root``, the smallest fingerprint in its group."""
    fingerprints = store(
        docs.select(
            *identity_columns(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    edges = link_fingerprints(fingerprints, max_bits, **join_options)
    roots = connected_components(edges).toDF("fingerprint", "root")
    release_materialized(edges)
    joined = skew_aware_join(fingerprints, roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _deduplicate_by_identity(df: DataFrame) -> DataFrame:
    """Keep one ``row`` per identity, breaking ties deterministically on its non-text columns."""
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(tiebreaker)
    )
    return df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts, words.counts - widths + 1, 0)
    starts = ranges(words.offsets[:-1], shingle_counts)
    buffer, offsets = words.joined()
    bounds = zip(
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[start:end], _HASH_SEED) for start, end in bounds], "<u8"
    )

    # Count votes with a histogram of byte values, which is 8x less work than counting per bit.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(votes) > shingle_counts[:, None]).view("<i8")
    )


def _build_grids(num_points: int, max_bits: int, segment_bits: int) -> np.ndarray:
    """Return one column of hash multipliers per grid, with zeros for unused coordinates.

    More groups mean more grids but fewer points per cell. The group count is chosen to minimize the
    estimated cost for ``num_points``.
    """
    num_segments = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_groups: int) -> float:
        points_per_cell = num_points * collision_prob ** (
            num_segments * (num_groups - max_bits) / num_groups
        )
        return math.comb(num_groups, max_bits) * (
            _COMPARISONS_PER_SHUFFLED_ROW + points_per_cell / 2
        )

    num_groups = min(range(max_bits + 2, num_segments + 1), key=estimate_cost)
    group_subsets = combinations(range(num_groups), num_groups - max_bits)
    mask = np.array(
        [
            np.isin(np.arange(num_segments) % num_groups, subset)
            for subset in group_subsets
        ]
    ).T
    return (
        splitmix64(np.arange(1, mask.size + 1, dtype=np.uint64)).reshape(mask.shape)
        * mask
    )


def _assign_grid_cells(
    batches: Iterable[pa.RecordBatch], grids: np.ndarray, segment_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(
            np.full(len(batch), grids.shape[1]), _POINTS_PER_BATCH
        ):
            fingerprints = batch["fingerprint"][row_slice].to_numpy()
            cells = (segment_counts(fingerprints, segment_bits) + 1).astype(
                np.uint64
            ) @ grids
            yield pa.record_batch(
                {
                    "cell": cells.ravel().view(np.int64),
                    "fingerprint": fingerprints.repeat(grids.shape[1]),
                }
            )


def _link_cells(
    batches: Iterable[pa.RecordBatch], max_bits: int, segment_bits: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each cell, vectorized across cells, and yield spanning forest edges."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for row_slice in iter_slices(sizes, _POINTS_PER_BATCH):
            members = batch["members"][row_slice].flatten().to_numpy()
            fingerprints, nodes = np.unique(members, return_inverse=True)
            points = segment_counts(fingerprints, segment_bits)
            roots = np.arange(len(fingerprints))
            cell_ends = np.repeat(
                counts_to_offsets(sizes[row_slice])[1:], sizes[row_slice]
            )
            active = np.arange(len(nodes))
            for step in range(1, sizes[row_slice].max()):
                active = active[active + step < cell_ends[active]]
                pairs = nodes[np.stack([active, active + step])]
                pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
                manhattan = np.abs(points[pairs[0]] - points[pairs[1]]).sum(
                    axis=1, dtype=np.int8
                )
                pairs = pairs[:, manhattan <= max_bits]
                hamming = np.bitwise_count(
                    (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
                )
                roots = _union_pairs(roots, pairs[:, hamming <= max_bits])
            has_parent = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {
                    "node": fingerprints[has_parent],
                    "parent": fingerprints[roots[has_parent]],
                }
            )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge each pair with vectorized union-find and return the root of every node."""
    while pairs.size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
    return roots
