"""Approximate nearest neighbour search by cosine, using a k-means tree with calibrated recall.

The tree is fitted on a sample and broadcast, and every row is assigned to one of its leaves. Leaves
are laid out in blocks of bounded size. Each query is routed to the blocks containing the leaves it
visits, and is scored exactly against the rows in those leaves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larderlake.llm.kmeans_tree import KMeansTree
from larderlake.llm.support import hash_sample, share, store, store_with_metrics
from larderlake.runtime import release_materialized, shuffle_partitions

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_MIN_BLOCK_ROWS = 256
_EPSILON = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` (``vec_id``, ``embedding``, ``leaf``) and their k-means tree."""

    rows: DataFrame
    tree: Broadcast
    dimensions: int
    leaf_sizes: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """The number of leaf ``visits`` per query and the ``recall`` measured at that setting."""

    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 50_000,
    branching: int = 16,
    leaf_rows: int = 32,
) -> VectorIndex:
    """Index each valid ``vec_id`` and ``embedding``, fitting the tree on at most ``sample_rows``.

    A row is skipped if its id is null, or if its vector is null, is zero, differs from the most
    common length or has a null or non-finite component. Duplicate ids are deduplicated by keeping
    the smallest vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    lengths = (
        vectors.groupBy(F.array_size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    most_common = lengths.orderBy(F.desc("count"), "length").first()
    dimensions = most_common.length if most_common else 1
    valid_df, metrics = store_with_metrics(_filter_valid_vectors(vectors, dimensions))
    sample = hash_sample(valid_df, "vec_id", sample_rows, metrics["rows"]).toArrow()
    tree = KMeansTree(
        _l2_normalize(_to_matrix(sample, dimensions)), branching, leaf_rows
    )
    broadcast_tree = share(spark, tree)

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = broadcast_tree.value.leaves_of(_to_matrix(batch, dimensions))
            yield batch.append_column("leaf", pa.array(leaves))

    indexed_df = store(
        valid_df.mapInArrow(assign_leaves, f"{valid_df.schema.toDDL()}, leaf int")
    )
    release_materialized(valid_df)
    leaf_sizes = np.zeros(tree.leaves, np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return VectorIndex(indexed_df, broadcast_tree, dimensions, leaf_sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    probes: int = 256,
) -> Calibration:
    """Find the fewest leaf visits that reach ``recall`` on up to ``probes`` sampled queries.

    Ground-truth neighbours come from one brute-force scan of the index. The search is then widened
    one leaf at a time until it would cover the target fraction of them.
    """
    valid_df = _filter_valid_vectors(queries, index.dimensions)
    tree = index.tree
    dimensions = index.dimensions
    sample = store(hash_sample(valid_df, "vec_id", probes, valid_df.count()))
    query_table = sample.toArrow()

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_nearest(query_table, batch, k, dimensions)

    def count_required_visits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vector, leaves in zip(
                _to_matrix(batch, dimensions), batch["leaves"].to_pylist()
            ):
                leaf_ranks = np.argsort(list(tree.value.best_bins(vector)))
                yield pa.record_batch({"visits": leaf_ranks[leaves] + 1})

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_exact, _NEIGHBOURS_SCHEMA), k
    )
    by_query = ground_truth.groupBy(F.col("query_id").alias("vec_id"))
    with_leaves = sample.join(
        by_query.agg(F.collect_list("leaf").alias("leaves")), "vec_id"
    )
    required_visits = np.sort(
        with_leaves.mapInArrow(count_required_visits, "visits long")
        .toArrow()["visits"]
        .to_numpy()
    )
    release_materialized(sample)
    if not len(required_visits):
        return Calibration(visits=1, recall=1.0)
    visits = int(required_visits[max(math.ceil(recall * len(required_visits)), 1) - 1])
    return Calibration(visits, float(np.mean(required_visits <= visits)))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    *,
    block_rows: int = 8192,
    lane_queries: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches per valid query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact cosine similarity in double precision. Ranks start at 1, and ties go to
    the smaller id. A query never matches the row with its own id. It searches more than ``visits``
    leaves if needed to find ``k`` other candidates.

    Each task holds about ``block_rows`` rows and ``lane_queries`` queries at a time, even with
    skewed leaves or duplicate vectors. The block size is reduced if it would leave tasks idle.
    """
    valid_df = _filter_valid_vectors(queries, index.dimensions)
    tree = index.tree
    dimensions = index.dimensions
    n_lanes = max(math.ceil(valid_df.count() / lane_queries), 1)
    sizes = index.leaf_sizes
    n_tasks = shuffle_partitions(valid_df.sparkSession)
    block_rows = min(block_rows, max(math.ceil(sizes.sum() / n_tasks), _MIN_BLOCK_ROWS))
    first_slots = np.cumsum(sizes) - sizes
    leaves = pa.table(
        {"leaf": np.arange(len(sizes)), "first_slot": first_slots, "size": sizes}
    )
    slot = F.col("first_slot") + F.pmod(F.xxhash64("vec_id"), "size")
    leaves = F.broadcast(valid_df.sparkSession.createDataFrame(leaves))
    blocks = index.rows.join(leaves, "leaf").select(
        *index.rows.columns,
        F.floor(slot / block_rows).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_lanes - 1))).alias("lane"),
    )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = partial(
            _plan_visits, first_slots.tolist(), sizes.tolist(), block_rows, visits, k
        )
        for batch in batches:
            for row_idx, vector in enumerate(_to_matrix(batch, dimensions)):
                leaves_by_block = plan(tree.value.best_bins(vector))
                routed = batch.take(np.full(len(leaves_by_block), row_idx))
                routed = routed.append_column(
                    "block", pa.array(list(leaves_by_block), pa.int64())
                )
                visited_leaves = pa.array(
                    leaves_by_block.values(), pa.list_(pa.int32())
                )
                yield routed.append_column("leaves", visited_leaves)

    def score_block(query_table: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_nearest(query_table, block, k, dimensions)])

    routed = valid_df.mapInArrow(
        route_queries, f"{valid_df.schema.toDDL()}, block long, leaves array<int>"
    )
    routed = routed.withColumn("lane", F.pmod(F.xxhash64("vec_id"), F.lit(n_lanes)))
    cogrouped = routed.groupBy("block", "lane").cogroup(blocks.groupBy("block", "lane"))
    return _rank_top_k(
        cogrouped.applyInArrow(score_block, _NEIGHBOURS_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(F.isnotnull("vec_id") & (F.array_size("embedding") == dimensions))
        .filter(F.log(squared_norm) < math.inf)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    values = pa.chunked_array(rows["embedding"]).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(rows), dimensions)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _plan_visits(
    first_slots: list[int],
    sizes: list[int],
    block_rows: int,
    visits: int,
    k: int,
    leaves: Iterator[int],
) -> dict[int, list[int]]:
    """Return the leaves one query visits, grouped by the blocks that contain their rows."""
    selected_leaves = list(islice(leaves, visits))
    n_candidates = sum(sizes[leaf] for leaf in selected_leaves)
    while n_candidates <= k and (leaf := next(leaves, None)) is not None:
        selected_leaves.append(leaf)
        n_candidates += sizes[leaf]
    leaves_by_block = defaultdict(list)
    for leaf in selected_leaves:
        first_slot = first_slots[leaf]
        last_slot = first_slots[leaf] + sizes[leaf] - 1
        for block in range(first_slot // block_rows, last_slot // block_rows + 1):
            leaves_by_block[block].append(leaf)
    return leaves_by_block


def _find_nearest(
    query_table: pa.Table, rows: pa.Table | pa.RecordBatch, k: int, dimensions: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest ``rows``, restricted to its ``leaves`` if provided."""
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows, dimensions)
    norms = np.linalg.norm(vectors, axis=1)
    query_ids, row_indices, scores = [], [], []
    queries = zip(
        query_table["vec_id"].to_pylist(), _to_matrix(query_table, dimensions)
    )
    for query_idx, (query_id, query) in enumerate(queries):
        eligible = ids != query_id
        if "leaves" in query_table.column_names:
            eligible &= np.isin(
                leaves, query_table["leaves"][query_idx].values.to_numpy()
            )
        candidates = np.flatnonzero(eligible)
        if len(candidates) > k:
            approx_scores = (
                vectors[candidates]
                @ (query / np.linalg.norm(query))
                / norms[candidates]
            )
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - _EPSILON
            ]
        # Rounding in a matrix product depends on row position. Sum per row to keep ties exact.
        exact_scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.sqrt((query**2).sum())
        )
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        query_ids += [query_id] * len(top_k)
        row_indices += candidates[top_k].tolist()
        scores += exact_scores[top_k].tolist()
    return pa.record_batch(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": ids[row_indices],
            "score": pa.array(scores, pa.float64()),
            "leaf": leaves[row_indices],
        }
    )
