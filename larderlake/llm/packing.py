"""Pack document pieces into as few training sequences as possible and report the optimality gap.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. Dual feasible
functions (Fekete and Schepers, 2001) then give a lower bound on the number of sequences it needs. A
partition that meets its bound is optimal and final. The others keep their full sequences, and their
remaining sequences are repartitioned and repacked.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderlake.llm.support import store_with_metrics, unpack_struct
from larderlake.llm.text import counts_to_offsets
from larderlake.operators.joins import union_all

_PLACEMENT_COLUMNS = ["sequence_id", "offset", "partition_id", "gap"]
_LAYOUT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, "
    "partition_id long, gap long, full boolean"
)
_SEQUENCES_PER_PARTITION = 2**28
_FINEST_ROUNDING = 32


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 20_000,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Add a ``sequence_id`` and contiguous ``offset`` to pieces of ``length`` 1 to ``capacity``.

    ``partition_id`` is the partition in which a piece was last packed, and ``gap`` is an upper
    bound on how many sequences that partition uses beyond its optimum. Repacking continues while at
    least two partitions have a gap and the last repack saved more than a ``min_gain`` fraction of
    all sequences. It never increases the sequence count.

    Every row, including duplicates, is placed exactly once, with equal lengths in input order. A
    null or out-of-range length raises ``ValueError``. Packing uses only the lengths, with about
    ``partition_pieces`` per task; the other columns are joined back afterwards.
    """
    length = F.col("length").cast("long")
    keyed = pieces.select(F.struct("*").alias("row"), length.alias("length"))
    keyed, metrics = store_with_metrics(
        keyed.withColumn("key", F.monotonically_increasing_id()),
        fitting=F.count_if(length.between(1, capacity)),
    )
    if metrics["fitting"] != metrics["rows"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # Start with one sequence per piece.
    pending = keyed.select("key", "length", F.col("key").alias("sequence_id"))
    n_pieces = n_sequences = total_sequences = metrics["rows"]
    is_open = (F.col("gap") > 0) & ~F.col("full")
    is_first = F.col("offset") == 0
    finalized, first_partition = [], 0
    for iteration in count():
        partitions = max(math.ceil(n_pieces / partition_pieces), 1)
        layout, metrics = store_with_metrics(
            _repack(pending, capacity, first_partition, partitions),
            sequences=F.count_if(is_first),
            open_pieces=F.count_if(is_open),
            open_sequences=F.count_if(is_open & is_first),
            first_open=F.min(F.when(is_open, F.col("partition_id"))),
            last_open=F.max(F.when(is_open, F.col("partition_id"))),
        )
        n_saved = n_sequences - metrics["sequences"]
        total_sequences -= n_saved
        at_most_one_open = metrics["first_open"] == metrics["last_open"]
        if at_most_one_open or (iteration and n_saved <= min_gain * total_sequences):
            break
        finalized.append(layout.filter(~is_open).withColumn("gap", F.lit(0)))
        pending = layout.filter(is_open)
        first_partition = first_partition + partitions
        n_pieces = metrics["open_pieces"]
        n_sequences = metrics["open_sequences"]
    packed = keyed.join(
        union_all([*finalized, layout]).select("key", *_PLACEMENT_COLUMNS), "key"
    )
    return packed.select(
        *unpack_struct("row", pieces, but=_PLACEMENT_COLUMNS), *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first in the fullest bin they fit."""
    bins = np.zeros(len(lengths), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    new_bin_ids = count()
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            free_size, bin_id = capacity, next(new_bin_ids)
        else:
            free_size = free_sizes[idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[idx]
        bins[item] = bin_id
        if (remaining := free_size - length) not in bins_by_free_size:
            insort(free_sizes, remaining)
        bins_by_free_size.setdefault(remaining, []).append(bin_id)
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths to new values such that items that fit in a bin still do,
    so the sum of the new values gives a bound. The functions used here round to multiples of 1 / k
    of a bin. Before rounding, for each threshold, items shorter than it count as zero, and items
    that leave less free space than it count as a full bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.concatenate(
        [[0, (capacity + 1) // 2], sizes[2 * sizes <= capacity]]
    )
    starts = np.searchsorted(sizes, thresholds)
    ends = np.searchsorted(sizes, capacity - thresholds, side="right")
    n_large_items = len(lengths) - counts_to_offsets(counts)[ends]

    def compute_bound(values: np.ndarray, bin_size: int) -> int:
        prefix_sums = counts_to_offsets(values * counts)
        return int(
            (
                n_large_items - (prefix_sums[starts] - prefix_sums[ends]) // bin_size
            ).max()
        )

    best = compute_bound(sizes, capacity)
    for k in range(1, _FINEST_ROUNDING + 1):
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        best = max(
            best,
            compute_bound(
                np.where(remainder, steps * capacity, k * sizes), k * capacity
            ),
        )
    return best


def _repack(
    moving: DataFrame, capacity: int, first_partition: int, partitions: int
) -> DataFrame:
    """Repartition by sequence, then repack each partition unless that needs more sequences."""

    def pack_partition(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("key")
        lengths = pieces["length"].to_numpy()
        current_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
        order = np.argsort(bins, kind="stable")
        bins, lengths = bins[order], lengths[order]
        loads = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "key": pieces["key"].take(order),
                "length": lengths,
                "sequence_id": key[0].as_py() * _SEQUENCES_PER_PARTITION + bins,
                "offset": counts_to_offsets(lengths)[:-1]
                - counts_to_offsets(loads)[bins],
                "partition_id": pieces["partition_id"],
                "gap": np.full(
                    len(bins), len(loads) - bin_count_lower_bound(lengths, capacity)
                ),
                "full": loads[bins] == capacity,
            }
        )

    partition_id = first_partition + F.pmod(
        F.xxhash64("sequence_id"), F.lit(partitions)
    )
    partitioned = moving.select(
        "key", "length", "sequence_id", partition_id.alias("partition_id")
    )
    return partitioned.groupBy("partition_id").applyInArrow(
        pack_partition, _LAYOUT_SCHEMA
    )
