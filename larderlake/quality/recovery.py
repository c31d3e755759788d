"""Recover landing data from quarantined CSV lines and truncated JSON files."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderlake.datasets import CSV_DATASETS, CUSTOMERS, LOAD_DATE, SOURCE_FILE, Dataset
from larderlake.functions.text_formats import (
    contains_only_json_objects,
    is_json,
    json_elements,
)
from larderlake.plans.bronze import ARCHIVE_LOAD_DATE
from larderlake.quality.landing_checks import bind_fields, header_names, load_strictly
from larderlake.runtime import run_concurrently, materialize, materialize_with_metrics
from larderlake.sources.inputs import read_pending_lines
from larderlake.sources.lake import Lake
from larderlake.sources.landing import read_documents, with_load_date

log = logging.getLogger(__name__)

RECOVERED_FILES = "recovered_customer_files"

# Matches from the end of the previous match through the next curly brace outside a JSON string.
_NEXT_BRACE_PATTERN = r'(?s)\G(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]'
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def replay_lines(lake: Lake, dataset: Dataset, load_date: date) -> DataFrame:
    """Reparse lines quarantined as ``bad_header`` by column name and load the valid ones.

    Returns each retried line's ``outcome``, plus its values if it was ``loaded``. Loaded lines are
    removed from quarantine so that later replays don't duplicate them.
    """
    quarantine = lake.quarantine(dataset)
    key_columns = ["file_path", "line_no"]
    with quarantine.sole_writer():
        # Tag by the last quarantine write so the bronze append is idempotent after a crash.
        tag = f"replay-of-{quarantine.last_write()}"
        lines = quarantine.read()
        is_retryable = F.col("reason") == "bad_header"
        is_valid = F.isnull("fault")
        positions = {
            name: F.array_position("names", name).cast("int") - 1
            for name in dataset.columns
        }
        parsed_df, metrics = materialize_with_metrics(
            bind_fields(
                lines.filter(is_retryable).withColumn("names", header_names()),
                dataset,
                positions,
            ),
            loads=F.collect_set(F.when(is_valid, F.col(LOAD_DATE))),
        )
        valid_df = parsed_df.filter(is_valid).select(
            "record.*", F.col("file_path").alias(SOURCE_FILE)
        )
        loaded_count = lake.bronze(dataset).append(
            with_load_date(valid_df, dataset, load_date),
            partition_by=LOAD_DATE,
            tag=tag,
        )
        remaining_df = lines.filter(~is_retryable).union(
            parsed_df.filter(~is_valid).select(lines.columns)
        )
        remaining_df = remaining_df.filter(F.col(LOAD_DATE).isin(metrics["loads"]))
        quarantine.replace_partitions(
            remaining_df, metrics["loads"], partition_by=LOAD_DATE
        )
    log.info(
        "%s: loaded %d lines, %d remain",
        dataset.name,
        loaded_count,
        quarantine.read().count(),
    )
    outcome = F.coalesce("fault", F.lit("loaded")).alias("outcome")
    parsed_df = parsed_df.select(
        *key_columns, outcome, F.when(is_valid, F.col("record")).alias("record")
    )
    return parsed_df.select(*key_columns, "outcome", "record.*")


def recover_json_objects(documents: DataFrame) -> DataFrame:
    """Return each complete object's ``text`` and ``object_no``, and whether its file was malformed.

    A malformed file yields the objects in its longest prefix that forms a valid array when ``]``
    is appended. A file with no objects produces one row with a null ``object_no``.
    """
    documents = materialize(
        documents.withColumn("recovered", ~contains_only_json_objects("file_text"))
    )
    elements = F.posexplode(json_elements("file_text")).alias("place", "text")
    valid_df = documents.filter("NOT recovered").select("file_path", elements)
    objects_df = valid_df.selectExpr(
        "file_path", "place + 1L AS object_no", "text"
    ).unionByName(_extract_leading_objects(documents.filter("recovered")))
    return (
        documents.drop("file_text")
        .join(objects_df, "file_path", "left")
        .hint("rebalance")
    )


def recover_customers(lake: Lake, load_date: date) -> DataFrame:
    """Load customer files from the landing folder, recovering complete objects from malformed ones.

    Returns the rows appended to bronze, each with its ``object_no`` and ``recovered`` flag. The
    ``recovered_customer_files`` table records each malformed file and its recovered row count.
    """
    objects_df = recover_json_objects(
        read_documents(lake.spark, lake.landing_root, CUSTOMERS)
    )
    parsed_df = materialize(
        objects_df.withColumn("record", F.from_json("text", CUSTOMERS.schema)).select(
            "record.*",
            F.lit(load_date).alias(LOAD_DATE),
            F.col("file_path").alias(SOURCE_FILE),
            "object_no",
            "recovered",
        )
    )
    customers = parsed_df.dropna(subset="object_no")
    bronze_df = customers.select(CUSTOMERS.bronze_columns)
    lake.bronze(CUSTOMERS).append(bronze_df, partition_by=LOAD_DATE)
    by_file = parsed_df.filter("recovered").groupBy(LOAD_DATE, SOURCE_FILE)
    file_count = lake.derived(RECOVERED_FILES).append(
        by_file.agg(F.count("object_no").alias("rows"))
    )
    log.info("%d broken customer files are listed in %s", file_count, RECOVERED_FILES)
    return customers


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load CSV files in strict mode, then replay the lines rejected for a header mismatch.

    The replay resolves fields by name from each file's header, so it tolerates reordered, added and
    missing columns. Returns one row per retried line: either ``loaded`` with its values, or the
    reason it remains quarantined.
    """
    lake = Lake.for_output(spark, out_dir)
    lines = read_pending_lines(spark, data_dir)

    def load_and_replay(dataset: Dataset) -> DataFrame:
        load_strictly(lake, lines, dataset, load_date, tag=f"strict-{load_date}")
        return replay_lines(lake, dataset, load_date)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, run_concurrently(spark, load_and_replay, CSV_DATASETS))


def _extract_leading_objects(documents: DataFrame) -> DataFrame:
    """Split each document into top-level objects and keep those before the first invalid one."""
    tokens = F.posexplode(
        F.regexp_extract_all("file_text", F.lit(_NEXT_BRACE_PATTERN), 0)
    )
    file_window = Window.partitionBy("file_path")
    depth_delta = F.when(F.col("piece").endswith("{"), 1).otherwise(-1)
    delimiter = F.when(F.col("object_no") == 1, r"\[").otherwise(",")
    prefix_pattern = F.concat(
        F.lit(rf"\A{_JSON_WHITESPACE_PATTERN}"),
        delimiter,
        F.lit(rf"{_JSON_WHITESPACE_PATTERN}\{{"),
    )
    is_valid = F.regexp_like("part", prefix_pattern) & is_json("text")
    sorted_tokens = F.array_sort(F.collect_list(F.struct("place", "piece")))
    return (
        documents.select("file_path", tokens.alias("place", "piece"))
        .withColumn(
            "opens",
            F.sum(depth_delta).over(file_window.orderBy("place")) == depth_delta,
        )
        .withColumn("object_no", F.count_if("opens").over(file_window.orderBy("place")))
        .groupBy("file_path", "object_no")
        .agg(F.array_join(sorted_tokens["piece"], "").alias("part"))
        .withColumn("text", F.substr("part", F.instr("part", "{")))
        .withColumn(
            "all_sound", F.bool_and(is_valid).over(file_window.orderBy("object_no"))
        )
        .filter("all_sound")
        .select("file_path", "object_no", "text")
    )
