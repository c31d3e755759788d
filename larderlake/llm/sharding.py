"""Reshard a corpus to new capacities while moving as few bytes as possible.

A shard is a list of Parquet files. Files are divided into blocks of rows, and a minimum-cost flow
from the old shard sizes to the new capacities assigns blocks to shards. Only files whose rows are
split across shards are rewritten; all others stay in place and are listed under their new shard.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, field, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larderlake.llm.support import store, unpack_struct
from larderlake.llm.text import counts_to_offsets
from larderlake.llm.transfers import assign_blocks, min_cost_flow
from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import new_scratch_path, release_materialized

_COLUMNS, _MANIFEST = "columns", "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {"shard": "int32", "uri": "string", "rows": "int64", "size": "int64"}
)


@dataclass(frozen=True)
class ShardFile:
    """One file in a ``shard``, with its row count and total row size in bytes."""

    shard: int
    uri: str
    rows: int
    size: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. ``moved_bytes`` counts bytes reassigned by the reshard that created it."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]
    moved_bytes: int = field(default=0, compare=False)

    @classmethod
    def of_folder(cls, spark: SparkSession, path: str) -> Shards:
        """Load an unpartitioned Parquet table as one shard per non-empty file, ordered by name."""
        docs = spark.read.parquet(path)
        files = [
            ShardFile(shard, *stats)
            for shard, stats in enumerate(_collect_file_stats(docs))
        ]
        return cls(spark, docs.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> Shards:
        """Load the shards that :func:`reshard` wrote to ``out_dir``."""
        files = spark.read.parquet(f"{out_dir}/{_MANIFEST}").collect()
        schema = spark.read.parquet(f"{out_dir}/{_COLUMNS}").schema
        return cls(spark, schema, [ShardFile(*file) for file in sorted(files)])

    def sizes(self) -> np.ndarray:
        """Return each shard's size in bytes, up to the last shard that has a file."""
        sizes = np.zeros(
            max((file.shard + 1 for file in self.files), default=0), np.int64
        )
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read all rows without a shuffle, adding ``shard`` and ``slot`` columns.

        Slots are zero-based and contiguous within each shard.
        """
        first_slots, rows_per_shard = [], {}
        for file in self.files:
            first_slots.append(rows_per_shard.get(file.shard, 0))
            rows_per_shard[file.shard] = first_slots[-1] + file.rows
        df = self._rows(range(len(self.files)), first_slot=first_slots)
        return df.select(
            *unpack_struct("row", df.select("row.*"), but=["shard", "slot"]),
            F.col("shard").cast("int"),
            (F.col("first_slot") + F.col("row_index")).alias("slot"),
        )

    def _rows(self, file_ids: Sequence[int], **file_cols: Sequence[int]) -> DataFrame:
        """Read each ``row`` of the given files, with its ``row_index`` and per-file metadata."""
        file_cols |= {
            "file": range(len(self.files)),
            "shard": [file.shard for file in self.files],
        }
        file_lookup = {
            name: pa.array(values, pa.int64()) for name, values in file_cols.items()
        }
        file_lookup["uri"] = pa.array([file.uri for file in self.files], pa.string())
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(self.files[i].uri))
            for i in file_ids
        ]
        docs = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = docs.metadataColumn("_metadata")
        return docs.select(
            F.struct("*").alias("row"),
            row_size().alias("size"),
            F.xxhash64("text").alias("text_hash"),
            metadata["file_path"].alias("uri"),
            metadata["row_index"].alias("row_index"),
        ).join(F.broadcast(self.spark.createDataFrame(pa.table(file_lookup))), "uri")

    def _save(self, out_dir: str) -> None:
        self.spark.read.schema(self.schema).parquet().write.parquet(
            f"{out_dir}/{_COLUMNS}"
        )
        manifest = pa.Table.from_pylist(
            [asdict(file) for file in self.files], _MANIFEST_SCHEMA
        )
        self.spark.createDataFrame(manifest).write.parquet(f"{out_dir}/{_MANIFEST}")


def row_size() -> Column:
    """Return the row size: the UTF-8 byte length of ``text`` (0 if null) plus a separator byte."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def reshard(
    source: Shards,
    weights: Sequence[float],
    *,
    out_dir: str | None = None,
    copies_together: bool = False,
    cost: Callable[[int, int], int] = lambda src, dst: int(src != dst),
    blocks_per_shard: int = 1024,
) -> Shards:
    """Return new shards, numbered from 0, sized in proportion to ``weights`` within about a block.

    ``cost`` is the per-byte cost of moving from an old shard to a new one; by default all moves
    cost the same. With ``copies_together``, duplicate texts are co-located with their first
    occurrence. A group larger than half of the smallest shard is split like any other rows.

    Every row is assigned to exactly one shard, regardless of content or duplicates. New files and
    then a manifest are written to ``out_dir``, which must be unused. Existing files are never
    modified, and the new shards may still reference them. Planning uses one value per file and
    about ``blocks_per_shard`` per shard, which bounds the data collected and broadcast.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    spark, supplies = source.spark, source.sizes()
    out_dir = out_dir or new_scratch_path(spark, "shards")
    capacities = np.ceil(supplies.sum() * np.divide(weights, sum(weights))).astype(
        np.int64
    )
    block_bytes = max(supplies.sum() / (blocks_per_shard * len(weights)), 1)
    block_rows = [
        math.ceil(file.rows * block_bytes / file.size) for file in source.files
    ]
    block_counts = [
        math.ceil(file.rows / rows) for file, rows in zip(source.files, block_rows)
    ]

    def read_with_blocks(file_ids: Sequence[int]) -> DataFrame:
        df = source._rows(
            file_ids,
            first_block=counts_to_offsets(block_counts)[:-1],
            block_rows=block_rows,
        )
        return df.withColumn("block", F.expr("first_block + row_index DIV block_rows"))

    row_metadata = read_with_blocks(range(len(source.files))).select(
        "file", "shard", "block", "size", "text_hash"
    )
    row_metadata = store(row_metadata)
    max_group_bytes = min(capacities[capacities > 0], default=0) / 2
    colocate = (
        _make_duplicate_colocator(row_metadata, max_group_bytes)
        if copies_together
        else lambda df: df
    )
    block_sizes = np.zeros(sum(block_counts), np.int64)
    totals = (
        colocate(row_metadata)
        .groupBy("block")
        .agg(F.sum("size").alias("size"))
        .toArrow()
    )
    block_sizes[totals["block"].to_numpy()] = totals["size"].to_numpy()

    cost_shape = len(supplies), len(weights)
    costs = np.reshape([cost(*edge) for edge in np.ndindex(cost_shape)], cost_shape)
    flow = min_cost_flow(supplies, capacities, costs)
    source_shards = np.repeat([file.shard for file in source.files], block_counts)
    targets = assign_blocks(
        block_sizes, source_shards, flow, capacities, bulky=4 * block_bytes
    )
    plan = pa.table({"block": np.arange(len(block_sizes)), "target": targets})
    plan = F.broadcast(spark.createDataFrame(plan))

    moved_bytes = F.sum(
        F.when(F.col("target") != F.col("shard"), F.col("size")).otherwise(0)
    )
    file_targets = colocate(row_metadata).join(plan, "block").groupBy("file")
    file_targets = file_targets.agg(
        F.min("target"), F.max("target"), moved_bytes
    ).collect()
    files = [
        replace(source.files[file_id], shard=low)
        for file_id, low, high, _ in file_targets
        if low == high
    ]
    if split_file_ids := [
        file_id for file_id, low, high, _ in file_targets if low != high
    ]:
        files += _write_shards(
            colocate(read_with_blocks(split_file_ids)).join(plan, "block"),
            source.schema,
            out_dir,
        )
    release_materialized(row_metadata)
    result = Shards(
        spark,
        source.schema,
        sorted(files, key=astuple),
        sum(row[3] for row in file_targets),
    )
    result._save(out_dir)
    return result


def _make_duplicate_colocator(
    row_metadata: DataFrame, max_group_bytes: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns duplicate texts to the ``block`` of their first occurrence."""
    duplicate_groups = store(
        row_metadata.groupBy("text_hash")
        .agg(
            F.min("block").alias("home"),
            F.max("block").alias("last"),
            F.sum("size").alias("size"),
        )
        .filter(
            (F.col("home") != F.col("last")) & (F.col("size") <= float(max_group_bytes))
        )
        .select("text_hash", "home")
    )
    block = F.coalesce("home", "block")
    return lambda df: skew_aware_join(
        df, duplicate_groups, "text_hash", "left"
    ).withColumn("block", block)


def _write_shards(df: DataFrame, schema: StructType, out_dir: str) -> list[ShardFile]:
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    path = f"{out_dir}/files"
    df.select("row.*", F.col("target").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(path)
    file_stats = _collect_file_stats(df.sparkSession.read.schema(schema).parquet(path))
    return [
        ShardFile(int(re.search(r"(\d+)/[^/]+$", stats[0])[1]), *stats)
        for stats in file_stats
    ]


def _collect_file_stats(docs: DataFrame) -> list[tuple[str, int, int]]:
    """Return the URI, row count and size of each file, sorted by URI."""
    uri = docs.metadataColumn("_metadata")["file_path"]
    row_sizes = docs.select(uri.alias("uri"), row_size().alias("size"))
    return sorted(
        map(tuple, row_sizes.groupBy("uri").agg(F.count("*"), F.sum("size")).collect())
    )
