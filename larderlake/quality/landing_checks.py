"""Validate pending landing files to catch errors that a permissive load would hide."""

from __future__ import annotations

import logging
import string
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.datasets import CSV_DATASETS, CUSTOMERS, LOAD_DATE, SOURCE_FILE, Dataset
from larderlake.functions.columns import any_of, first_matching_label
from larderlake.functions.text_formats import (
    extract_csv_columns,
    csv_field_count,
    csv_fields,
    contains_only_json_objects,
    is_blank,
    json_elements,
    split_csv,
    cast_columns,
)
from larderlake.operators.joins import skew_aware_join, union_all
from larderlake.plans.bronze import ARCHIVE_LOAD_DATE, ingest
from larderlake.runtime import run_concurrently, materialize
from larderlake.sources.inputs import read_pending_documents, read_pending_lines
from larderlake.sources.lake import Lake
from larderlake.sources.landing import read_lines, with_load_date

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StrictLoadResult:
    """Row counts and rejected lines from a strict load of one dataset."""

    accepted: int
    rejected: int
    rejected_lines: DataFrame


def header_names() -> Column:
    """Parse the ``header`` column into an array of lowercase column names."""
    # Lowercase ASCII only: lower() would also map Unicode look-alikes to expected column names.
    return csv_fields(
        F.translate("header", string.ascii_uppercase, string.ascii_lowercase)
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate headers against the schema, returning one row per CSV file of a known dataset."""
    expected_columns_by_folder = F.create_map(
        *(
            F.lit(item)
            for dataset in CSV_DATASETS
            for item in (dataset.folder, dataset.columns)
        )
    )
    non_blank_line_no = F.when(~is_blank("line_text"), F.col("line_no"))
    files_df = (
        lines.filter(any_of(_is_dataset_file(dataset) for dataset in CSV_DATASETS))
        .groupBy("file_path")
        .agg(
            F.min(non_blank_line_no).alias("header_line_no"),
            F.min_by("line_text", non_blank_line_no).alias("header"),
            F.greatest(F.count(non_blank_line_no) - 1, F.lit(0)).alias("data_lines"),
        )
        .withColumns(
            {
                "found": F.coalesce(header_names(), F.array()),
                "declared": expected_columns_by_folder[
                    F.substring_index("file_path", "/", 1)
                ],
            }
        )
    )
    actual = F.col("found")
    expected = F.col("declared")
    verdict = first_matching_label(
        {
            "empty": F.col("header").isNull(),
            "ok": actual == expected,
            "reordered": F.sort_array(actual) == F.sort_array(expected),
        },
        otherwise="mismatch",
    )
    unknown_columns = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return files_df.select(
        "file_path",
        verdict.alias("verdict"),
        F.size(F.array_except(expected, actual)).alias("missing_columns"),
        F.size(unknown_columns).alias("unknown_columns"),
        "data_lines",
        "header_line_no",
        "header",
    )


def validate_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the dataset's data lines with a typed ``record`` and any rejection ``reason``."""
    lines = lines.filter(_is_dataset_file(dataset) & ~is_blank("line_text"))
    # Materialize the headers so their size is known; if small, the join avoids shuffling the lines.
    headers = materialize(check_headers(lines))
    data_lines = skew_aware_join(lines, headers, "file_path").filter(
        "line_no > header_line_no"
    )
    positions = {name: position for position, name in enumerate(dataset.columns)}
    reason = F.when(F.col("verdict") != "ok", "bad_header").otherwise(F.col("fault"))
    return bind_fields(data_lines, dataset, positions).select(
        "file_path", "line_no", "line_text", reason.alias("reason"), "header", "record"
    )


def bind_fields(
    lines: DataFrame, dataset: Dataset, positions: Mapping[str, Column | int]
) -> DataFrame:
    """Parse ``line_text`` into a typed ``record`` using the given field ``positions``.

    Also adds a ``fault`` column with the first validation error, if any.
    """
    typed_columns = cast_columns(dataset.types)
    validation_error = first_matching_label(
        {
            "repeated_header": F.col("line_text") == F.col("header"),
            "field_count": F.size("fields") != csv_field_count("header"),
            "missing_key": F.isnull(dataset.key),
            "bad_number": any_of(
                typed_columns[name].isNull() & F.isnotnull(name)
                for name in dataset.number_columns
            ),
        }
    )
    record = F.struct(*(column.alias(name) for name, column in typed_columns.items()))
    return (
        lines.withColumn("fields", split_csv("line_text"))
        .withColumns(extract_csv_columns("fields", positions))
        .select(*lines.columns, record.alias("record"), validation_error.alias("fault"))
    )


def load_strictly(
    lake: Lake,
    lines: DataFrame,
    dataset: Dataset,
    load_date: date,
    *,
    tag: str | None = None,
) -> StrictLoadResult:
    """Append the dataset's valid lines to bronze and its invalid lines to the quarantine table."""
    validated_df = materialize(validate_lines(lines, dataset))
    valid_df = validated_df.filter(F.col("reason").isNull())
    valid_df = valid_df.select("record.*", F.col("file_path").alias(SOURCE_FILE))
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).drop("record")
    # Write bronze last, because a load is considered complete as soon as bronze has its tag.
    rejected_count = lake.quarantine(dataset).append(
        invalid_df.withColumn(LOAD_DATE, F.lit(load_date)),
        partition_by=LOAD_DATE,
        tag=tag,
    )
    accepted_count = lake.bronze(dataset).append(
        with_load_date(valid_df, dataset, load_date), partition_by=LOAD_DATE, tag=tag
    )
    log.info(
        "%s: accepted %d lines and rejected %d",
        dataset.name,
        accepted_count,
        rejected_count,
    )
    return StrictLoadResult(accepted_count, rejected_count, invalid_df.drop("header"))


def ingest_strictly(
    lake: Lake, dataset: Dataset, load_date: date, *, tag: str | None = None
) -> int:
    """Run the strict variant of :func:`larderlake.plans.bronze.ingest` for the daily batch.

    JSON fields are resolved by name and can't end up in the wrong columns, so JSON loads as usual.
    """
    if dataset not in CSV_DATASETS:
        return ingest(lake, dataset, load_date, tag=tag)
    lines = read_lines(lake.spark, lake.landing_root, dataset)
    return load_strictly(lake, lines, dataset, load_date, tag=tag).accepted


def validate_documents(documents: DataFrame, dataset: Dataset = CUSTOMERS) -> DataFrame:
    """Check JSON files for well-formedness and schema violations, returning one row per file.

    Objects are rebalanced across tasks before validation to avoid skew from uneven file sizes.
    """
    elements = F.when(F.col("is_valid"), json_elements("file_text"))
    objects_df = (
        documents.withColumn("is_valid", contains_only_json_objects("file_text"))
        .select("file_path", "is_valid", F.explode_outer(elements).alias("object"))
        .hint("rebalance")
        .withColumns(
            {
                "names": F.json_object_keys("object"),
                "texts": _parse_fields_as("string", dataset),
                "values": _parse_fields_as("variant", dataset),
            }
        )
    )
    expected = F.lit(dataset.columns)
    is_mistyped = any_of(
        _has_type_mismatch(name, dtype) for name, dtype in dataset.types.items()
    )
    unknown_fields = F.array_distinct(
        F.flatten(F.collect_set(F.array_except("names", expected)))
    )
    metrics = {
        "object_count": F.count("object"),
        "incomplete_objects": F.count_if(F.size(F.array_except(expected, "names")) > 0),
        "mistyped_objects": F.count_if(is_mistyped),
        "unknown_fields": F.array_join(F.sort_array(unknown_fields), ","),
    }
    return objects_df.groupBy("file_path", "is_valid").agg(
        *(
            F.when(F.col("is_valid"), metric).alias(name)
            for name, metric in metrics.items()
        )
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of each pending CSV file against the expected columns.

    Fields are resolved by position, so a reordered file would silently load into the wrong columns.
    Returns one row per file with a verdict (``ok``, ``reordered``, ``mismatch`` or ``empty``) and
    counts of missing columns, unknown columns and data lines. The comparison is case-insensitive.
    """
    return check_headers(read_pending_lines(spark, data_dir)).drop(
        "header_line_no", "header"
    )


def csv_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = ARCHIVE_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load pending CSV files in strict mode and return each rejected line with its reason.

    Valid lines are appended to bronze and invalid lines to a quarantine table alongside it. The
    reason is the first match among ``bad_header``, ``repeated_header``, ``field_count``,
    ``missing_key`` and ``bad_number``.
    """
    lake = Lake.for_output(spark, out_dir)
    lines = read_pending_lines(spark, data_dir)
    results = run_concurrently(
        spark,
        lambda dataset: load_strictly(lake, lines, dataset, load_date),
        CSV_DATASETS,
    )
    return union_all(result.rejected_lines for result in results)


def json_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect malformed customer files and schema drift before they silently load as nulls.

    Returns one row per file. For valid files, it counts all objects, objects with missing fields
    and objects with type mismatches, and lists any fields that are not in the schema.
    """
    return validate_documents(read_pending_documents(spark, data_dir))


def _is_dataset_file(dataset: Dataset) -> Column:
    return F.col("file_path").startswith(f"{dataset.folder}/")


def _parse_fields_as(dtype: str, dataset: Dataset) -> Column:
    return F.from_json(
        "object", ", ".join(f"{column} {dtype}" for column in dataset.columns)
    )


def _has_type_mismatch(column: str, dtype: str) -> Column:
    raw_value = F.col("texts")[column]
    is_string = F.schema_of_variant(F.col("values")[column]).eqNullSafe("STRING")
    if dtype == "string":
        return raw_value.isNotNull() & ~is_string
    return raw_value.isNotNull() & (is_string | raw_value.try_cast(dtype).isNull())
