"""Read a dataset's landing folder with its declared schema, as a batch or as a stream.

A file is normally delivered whole, as ``orders/2024-04-07.csv``. A parallel writer may deliver it
in pieces instead, as folders ``orders/shard=<s>/piece=<n>@2024-04-07.csv/`` whose files each start
with the header; all of their rows are attributed to ``orders/2024-04-07.csv``. Sharding only limits
the size of each directory listing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from larderlake.datasets import LOAD_DATE, SOURCE_FILE, Dataset
from larderlake.functions.text_formats import (
    extract_csv_columns,
    is_blank,
    is_json,
    json_elements,
    split_csv,
    cast_columns,
    strip_byte_order_mark,
)
from larderlake.functions.times import utc_date
from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import materialize
from larderlake.sources.files import Folder, create_file_stream_reader

SHARD = "shard"
PIECE = "piece"
PIECE_SEPARATOR = "@"

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
DOCUMENTS_SCHEMA = "file_path string, file_text string"


def read_landing(spark: SparkSession, landing_root: str, dataset: Dataset) -> DataFrame:
    """Read the dataset's data columns and each row's source file; empty if no files have landed."""
    folder = Folder(spark, f"{landing_root}/{dataset.folder}")
    if not folder.exists():
        return empty_dataframe(spark, f"{dataset.schema}, {SOURCE_FILE} string")
    return parse_files(_read_text(spark.read, folder, dataset), dataset)


def stream_landing(
    spark: SparkSession, landing_root: str, dataset: Dataset
) -> DataFrame:
    """Stream the raw text of each new file once. Parse micro-batches with :func:`parse_files`."""
    folder = Folder(spark, f"{landing_root}/{dataset.folder}")
    folder.create()
    return _read_text(create_file_stream_reader(spark), folder, dataset)


def parse_files(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the raw text of complete files into the rows that :func:`read_landing` returns."""
    return (
        _parse_csv_records if dataset.file_format == "csv" else _parse_json_records
    )(raw_df, dataset)


def read_lines(spark: SparkSession, landing_root: str, dataset: Dataset) -> DataFrame:
    """Read the raw lines of the dataset's files, numbered from 1. Each piece counts as a file.

    A large file is split into blocks that are read in parallel. Each task numbers its own lines, so
    the per-file running total only has to cover the blocks' line counts.
    """
    folder = Folder(spark, f"{landing_root}/{dataset.folder}")
    if not folder.exists():
        return empty_dataframe(spark, LINES_SCHEMA)
    raw_df = spark.read.text(folder.path, recursiveFileLookup=True).select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines = _with_source_file(raw_df, folder, dataset, join_pieces=False)
    lines = materialize(lines.withColumnRenamed(SOURCE_FILE, "file_path"))
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("block"))
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_path", "block", (last_line_no - F.col("last_position")).alias("shift")
        )
    )
    joined_df = skew_aware_join(lines, block_offsets, ["file_path", "block"])
    return joined_df.selectExpr("file_path", "position + shift AS line_no", "line_text")


def read_documents(
    spark: SparkSession, landing_root: str, dataset: Dataset
) -> DataFrame:
    """Read the raw text of each of the dataset's files."""
    folder = Folder(spark, f"{landing_root}/{dataset.folder}")
    if not folder.exists():
        return empty_dataframe(spark, DOCUMENTS_SCHEMA)
    documents = _read_text(spark.read, folder, dataset)
    return documents.selectExpr(f"{SOURCE_FILE} AS file_path", "value AS file_text")


def with_load_date(
    df: DataFrame, dataset: Dataset, load_date: date | None = None
) -> DataFrame:
    """Conform landing rows to the bronze schema. The load date defaults to today in UTC."""
    load_date_col = (
        utc_date(F.current_timestamp()) if load_date is None else F.lit(load_date)
    )
    return df.select(*dataset.columns, load_date_col.alias(LOAD_DATE), SOURCE_FILE)


def _read_text(
    reader: DataFrameReader | DataStreamReader, folder: Folder, dataset: Dataset
) -> DataFrame:
    """Read each JSON file or CSV line into ``value``. CSV lines also get ``file`` and ``block``."""
    reader = reader.option("recursiveFileLookup", True)
    if dataset.file_format == "csv":
        metadata_exprs = [
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
        ]
        raw_df = reader.text(folder.path).selectExpr("value", *metadata_exprs)
    else:
        raw_df = reader.text(folder.path, wholetext=True)
        raw_df = raw_df.select(strip_byte_order_mark("value").alias("value"))
    return _with_source_file(raw_df, folder, dataset)


def _parse_csv_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each non-blank line into a row, skipping each file's header (its first non-blank line).

    Spark's CSV reader can't be used here: it fails on very wide lines, skips tab-only lines and
    parses text such as 5d as a number. Instead, one pass finds the headers and a second drops them.
    The broadcast between the passes holds one line ID per file, which is smaller than the file list.
    """
    # Each block is read sequentially by a single task, so both passes assign the same line IDs.
    lines = lines.filter(~is_blank("value")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers = (
        lines.groupBy("file", "block")
        .agg(F.min("place").alias("place"))
        .groupBy("file")
        .agg(F.min_by("place", "block").alias("place"))
    )
    column_indexes = {name: index for index, name in enumerate(dataset.columns)}
    return (
        lines.join(F.broadcast(headers.select("place")), "place", "anti")
        .select(split_csv("value").alias("fields"), SOURCE_FILE)
        .withColumns(extract_csv_columns("fields", column_indexes))
        .withColumns(cast_columns(dataset.types))
        .select(*dataset.columns, SOURCE_FILE)
    )


def _parse_json_records(documents: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each document into one row per object, or a single row of nulls if it is malformed.

    Spark's multi-line JSON reader can't be used here: it accepts trailing garbage and may return
    partial results for a truncated document.
    """
    null_fallback = F.array(F.lit(None).cast("string"))
    element = F.explode(
        F.when(is_json("value"), json_elements("value")).otherwise(null_fallback)
    )
    records = documents.filter(F.col("value").rlike(r"\S")).select(
        element.alias("text"), SOURCE_FILE
    )
    if not records.isStreaming:
        # Document sizes are highly skewed: rebalance to split large ones and avoid small files.
        records = records.hint("rebalance")
    parsed_df = records.withColumn("record", F.from_json("text", dataset.schema))
    return parsed_df.select("record.*", SOURCE_FILE)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_struct = F.lit(None).cast(f"struct<{schema}>")
    return spark.range(0).select(null_struct.alias("row")).select("row.*")


def _with_source_file(
    df: DataFrame, folder: Folder, dataset: Dataset, *, join_pieces: bool = True
) -> DataFrame:
    """Add each row's file path, relative to the landing root so it stays valid if the lake moves.

    This runs for every ingested row, so the common case needs only a single regex match.
    """
    uri = F.input_file_name()
    raw_path = F.col(SOURCE_FILE)
    folder_regex = rf"\A[^/]*(?://[^/]*)?\Q{folder.uri_path()}/\E"
    path_regex, decoded = "(.*)", _unescape(raw_path)
    if join_pieces:
        piece_regex = rf"{SHARD}=\d+/{PIECE}=-?\d+{PIECE_SEPARATOR}"
        path_regex = rf"(?:{piece_regex})?((?<={PIECE_SEPARATOR})[^/]*|.*)"
        # Piece names are escaped twice: once as a folder name and again as part of the URI.
        decoded = F.when(
            uri.rlike(folder_regex + piece_regex), _unescape(decoded)
        ).otherwise(decoded)
    relative_path = F.when(raw_path.contains("%"), decoded).otherwise(raw_path)
    with_path_df = df.withColumn(
        SOURCE_FILE, F.regexp_extract(uri, folder_regex + path_regex, 1)
    )
    return with_path_df.withColumn(
        SOURCE_FILE, F.concat(F.lit(f"{dataset.folder}/"), relative_path)
    )


def _unescape(path: Column) -> Column:
    # url_decode would turn a plus sign into a space.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
