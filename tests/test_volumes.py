"""Tests for job shuffle volume and memory usage, using long synthetic, incompressible strings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larderlake.analytics.estimates import approx_category_overlap
from larderlake.crosscheck import crosscheck_sql
from larderlake.datasets import LOAD_DATE, ORDER_ITEMS
from larderlake.models.recommendations import fit_taste_mixture
from larderlake.operators import joins
from larderlake.operators.compare import count_changes
from larderlake.operators.joins import KeySet
from larderlake.operators.upsert import read_keyed_table, replace_keys, upsert
from larderlake.plans import bronze, exports, gold, silver
from larderlake.plans.views import SilverViews
from larderlake.quality import bronze_audits, rules
from larderlake.runtime import materialize, shuffle_partitions
from larderlake.sources.inputs import export_path, read_bronze
from larderlake.sources.lake import Lake
from tests.builders import make_bronze_df, make_df, line, order, write_data_dir
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    holding_under,
    shuffling_under,
    tasks_per_stage,
)

LINES, NAME_BYTES = 8_000, 2_048
QUARTER_TABLE_BYTES = LINES * NAME_BYTES // 4


def wide_lines(spark, num_products=LINES):
    """Build bronze line items from L0000 up, each with a unique order and a long product name."""
    name_parts = [
        F.expr(f"sha2(concat(id % {num_products}, '-{n}'), 512)") for n in range(16)
    ]
    overrides = {
        "item_id": F.format_string("L%04d", "id"),
        "order_id": F.format_string("O%04d", "id"),
        "product_name": F.concat(*name_parts),
    }
    template_df = F.broadcast(make_bronze_df(spark, ORDER_ITEMS, line("L", "O")))
    return (
        spark.range(LINES, numPartitions=2)
        .crossJoin(template_df)
        .withColumns(overrides)
        .drop("id")
    )


def with_one_correction(lines_df):
    return lines_df.withColumn("qty", F.expr("if(item_id = 'L0300', 2, qty)"))


def test_checksums_detect_moved_nulls_swapped_values_and_duplicate_pairs(
    spark, either_join
):
    schema = "id string, a string, b string"
    common_rows = [("D00", "x", "y"), ("C00", "x", "y")]
    before = [
        ("A00", "x", None),
        ("B00", "x", "y"),
        ("B01", "z", "y"),
        (None, "x", "y"),
    ]
    after = [
        ("A00", None, "x"),
        ("B00", "z", "y"),
        ("B01", "x", "y"),
        *[("C00", "x", "y")] * 2,
    ]
    before, after = (
        make_df(spark, schema, [*common_rows, *rows]) for rows in (before, after)
    )
    assert_same_rows(count_changes(before, after, "id"), [(6, 7, 5, 4)])
    assert_same_rows(count_changes(before, before, "id"), [(6, 6, 0, 0)])


def test_key_set_split_preserves_rows_and_has_no_false_negatives(spark, either_join):
    df = spark.range(5_000).selectExpr("string(nullif(id, 0)) AS id")
    keys_df = df.filter("id IS NULL OR id LIKE '%7'")
    candidates, others = (
        [row.id for row in part.collect()]
        for part in KeySet.of(keys_df, "id").split(df)
    )
    assert {row.id for row in keys_df.collect()} <= set(candidates) and len(
        candidates
    ) < 750
    assert len(candidates + others) == len({*candidates, *others}) == 5_000


def assert_one_line_is_corrected(table):
    assert_same_rows(
        read_keyed_table(table).groupBy("qty").count(), [(1, LINES - 1), (2, 1)]
    )


def test_replacing_scattered_keys_does_not_shuffle_other_rows(spark, lake, either_join):
    table = lake.silver(ORDER_ITEMS)
    lines_df = wide_lines(spark)
    upsert(table, lines_df, "item_id")
    batch_df = with_one_correction(lines_df).filter("item_id LIKE '%00'")
    with shuffling_under(spark, QUARTER_TABLE_BYTES):
        replace_keys(table, KeySet.of(batch_df, "item_id"), batch_df)
    assert_one_line_is_corrected(table)


def test_full_table_upsert_shuffles_only_changed_rows(spark, lake):
    table = lake.silver(ORDER_ITEMS)
    lines_df = wide_lines(spark)
    upsert(table, lines_df, "item_id")
    with shuffling_under(spark, QUARTER_TABLE_BYTES):
        changes_df = upsert(table, with_one_correction(lines_df), "item_id")
    assert_same_rows(changes_df.select("item_id", "previous.qty"), [("L0300", 1)])
    assert_one_line_is_corrected(table)


def test_batch_upsert_shuffles_only_stored_rows_with_matching_keys(
    spark, lake, either_join
):
    table = lake.silver(ORDER_ITEMS)
    lines_df = wide_lines(spark)
    upsert(table, lines_df, "item_id")
    batch_df = with_one_correction(lines_df).filter("item_id LIKE '%00'")
    with shuffling_under(spark, QUARTER_TABLE_BYTES):
        upsert(table, batch_df, "item_id", keys_from=batch_df)
    assert_one_line_is_corrected(table)


def test_history_clustered_by_load_date_is_imported_without_shuffle(
    spark, lake, tmp_path
):
    wide_lines(spark).write.parquet(export_path(str(tmp_path), ORDER_ITEMS))
    with shuffling_under(spark, QUARTER_TABLE_BYTES):
        bronze.import_history(lake, str(tmp_path), ORDER_ITEMS)
    assert lake.bronze(ORDER_ITEMS).read().count() == LINES


def test_unclustered_history_import_writes_one_file_per_load_date(
    spark, lake, settings, tmp_path
):
    settings({"spark.sql.files.minPartitionNum": "20"})
    load_date_expr = f"date_add(DATE '2024-01-01', int(id % 20)) AS {LOAD_DATE}"
    df = spark.range(400, numPartitions=20).selectExpr(
        "string(id) AS item_id", load_date_expr
    )
    df.write.parquet(export_path(str(tmp_path), ORDER_ITEMS))
    bronze.import_history(lake, str(tmp_path), ORDER_ITEMS)
    bronze_df = lake.bronze(ORDER_ITEMS).read()
    assert (len(bronze_df.inputFiles()), bronze_df.count()) == (20, 400)


def lines_with_a_second_version(spark):
    update_df = make_bronze_df(
        spark, ORDER_ITEMS, line("L0300", "O0300", "2024-02-01", qty=2)
    )
    return wide_lines(spark).unionByName(update_df)


def test_lines_with_unique_keys_are_written_to_silver_without_shuffle(
    spark, lake, either_join
):
    with shuffling_under(spark, QUARTER_TABLE_BYTES):
        silver.store(lake, ORDER_ITEMS, lines_with_a_second_version(spark))
    assert_one_line_is_corrected(lake.silver(ORDER_ITEMS))


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, lake, settings):
    def get_codecs(*dfs) -> set[str]:
        return {file.split(".")[-2] for df in dfs for file in df.inputFiles()}

    table = lake.silver(ORDER_ITEMS)
    lines_df = make_bronze_df(spark, ORDER_ITEMS, line("L0300", "O1"))
    upsert(table, lines_df, "item_id")
    changes_df = upsert(table, with_one_correction(lines_df), "item_id", tag="second")
    assert get_codecs(table.read(), changes_df, materialize(lines_df)) == {"zstd"}
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    assert get_codecs(materialize(lines_df)) == {"snappy"}


def test_taste_mixture_aggregates_per_customer_without_shuffling_weights(
    spark, monkeypatch
):
    num_purchases, num_components = 64_000, 16
    id_exprs = [
        "string(id % 8000) AS customer_id",
        "concat(id DIV 8000, id % 97) AS product_id",
    ]
    purchases_df = spark.range(num_purchases, numPartitions=8).selectExpr(*id_exprs)
    _, customer_weights_df = fit_taste_mixture(purchases_df, num_components, steps=1)
    with shuffling_under(spark, num_purchases * 16):
        broadcast_result = customer_weights_df.collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        fit_taste_mixture(purchases_df, num_components, steps=1)[1], broadcast_result
    )


@pytest.fixture
def large_dir(settings, tmp_path):
    """Create a data directory whose line item table is 20 times the target scan size per task."""
    lines = [line(f"L{n}", "O1", category="AB"[n % 2]) for n in range(LINES)]
    return write_large_dir(settings, tmp_path, lines, [order("O1", customer_id="C1")])


def write_large_dir(settings, tmp_path, lines, orders):
    data_dir = write_data_dir(tmp_path, raw_order_items=lines, raw_orders=orders)
    size_bytes = (tmp_path / "raw_order_items.parquet").stat().st_size
    settings(
        {
            "spark.larderlake.scanBytes": str(size_bytes // 20),
            "spark.sql.files.maxPartitionBytes": "128m",
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        }
    )
    return data_dir


def test_compaction_parallelism_scales_with_table_size(spark, large_dir):
    with tasks_per_stage(spark) as task_counts:
        compacted_df = exports.compact_bronze_items(spark, large_dir)
    assert max(task_counts) >= 20 and shuffle_partitions(spark) >= 40
    assert compacted_df.count() == LINES


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_rule_check_parallelism_scales_with_table_size(
    spark, large_dir, settings, layer
):
    if layer == "silver":
        settings({"spark.sql.parquet.compression.codec": "uncompressed"})
        raw_df = spark.read.parquet(export_path(large_dir, ORDER_ITEMS))
        table = Lake.at(spark, large_dir).silver(ORDER_ITEMS)
        table.overwrite(silver.to_silver_rows(ORDER_ITEMS, raw_df))
    with tasks_per_stage(spark) as task_counts:
        report = rules.silver_rule_checks(spark, large_dir).collect()
    assert max(task_counts) >= 20
    assert [row.checked_rows for row in report if row.rule == "has_amount"] == [LINES]


def test_buyer_sketch_parallelism_scales_with_table_size(spark, large_dir):
    with tasks_per_stage(spark) as task_counts:
        assert_same_rows(approx_category_overlap(spark, large_dir), [("A", "B", 1, 1)])
    assert max(task_counts) >= 20


def test_key_audit_parallelism_scales_with_table_size(spark, large_dir):
    with tasks_per_stage(spark) as task_counts:
        audit_rows = bronze_audits.duplicate_key_audit(spark, large_dir).collect()
    assert max(task_counts) >= 20
    assert sorted(row.key_count for row in audit_rows) == [0, 0, 1, LINES]


@pytest.fixture
def merged_by_size(settings):
    """Make AQE coalesce shuffle partitions by target size, ignoring minimum size and idle cores."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )


@pytest.mark.usefixtures("merged_by_size")
@pytest.mark.parametrize(
    "on_one_order", [0, LINES // 2], ids=["small orders", "one huge order"]
)
def test_large_join_to_orders_has_no_skewed_partitions(
    spark, settings, tmp_path, on_one_order
):
    lines = [line(f"L{n}", f"O{max(n, on_one_order)}") for n in range(LINES)]
    orders = [order(f"O{n}") for n in range(LINES)]
    delivered_df = SilverViews(
        spark, write_large_dir(settings, tmp_path, lines, orders)
    ).delivered_lines
    counts_df = delivered_df.groupBy(F.spark_partition_id()).agg(
        F.count("item_id").alias("lines")
    )
    rows_per_partition = [row.lines for row in counts_df.collect()]
    assert sum(rows_per_partition) == LINES and max(rows_per_partition) < LINES // 8


@pytest.mark.usefixtures("merged_by_size")
def test_large_key_audit_keeps_parallelism_in_every_group_by_stage(spark, large_dir):
    audit_df = bronze_audits.audit_keys(
        read_bronze(spark, large_dir, ORDER_ITEMS), ORDER_ITEMS
    )
    with tasks_per_stage(spark) as task_counts:
        assert_same_rows(audit_df.collect(), [(LINES, 0, LINES, 0, 0, 0)])
    final_agg_task_count, *group_by_task_counts = sorted(task_counts)
    assert final_agg_task_count == 1 and min(group_by_task_counts) >= 20


GROUP_LINES = 200_000
HALF_GROUP_BYTES = GROUP_LINES * NAME_BYTES // 2


@pytest.fixture
def one_row_group(spark, tmp_path):
    """Write wide line items as one unsplittable row group and return the data directory.

    L0 has an exact duplicate and L1 has a conflicting version.
    """
    overrides = {
        "item_id": F.expr(f"concat('L', id % {GROUP_LINES})"),
        "product_name": F.lit("x" * NAME_BYTES),
        "qty": F.expr("if(id = 1, 2, 1)"),
    }
    template_df = F.broadcast(make_bronze_df(spark, ORDER_ITEMS, line("L", "O")))
    lines_df = (
        spark.range(GROUP_LINES + 2, numPartitions=1)
        .crossJoin(template_df)
        .withColumns(overrides)
    )
    data_dir = write_data_dir(tmp_path)
    lines_df.drop("id").write.parquet(
        export_path(data_dir, ORDER_ITEMS), mode="overwrite"
    )
    return data_dir


def test_key_audit_does_not_buffer_entire_row_group(spark, one_row_group):
    with holding_under(spark, HALF_GROUP_BYTES):
        audit_rows = bronze_audits.duplicate_key_audit(spark, one_row_group).collect()
    assert ("raw_order_items", GROUP_LINES + 2, 0, GROUP_LINES, 2, 1, 1) in audit_rows


def test_compaction_does_not_buffer_entire_row_group(spark, one_row_group):
    with holding_under(spark, HALF_GROUP_BYTES):
        deduped_df = exports.collapse_duplicates(
            read_bronze(spark, one_row_group, ORDER_ITEMS), ORDER_ITEMS
        )
        materialized_df = materialize(deduped_df)
    assert_same_rows(
        materialized_df.groupBy("copies").count(), [(1, GROUP_LINES), (2, 1)]
    )


@pytest.fixture
def resent_lines(tmp_path):
    """Create a data directory with unique, duplicate, corrected, tied and null-key line items."""
    nan, later_date = float("nan"), "2024-02-01"
    lines = [
        line("single", "O1", unit_price=-0.0),
        *(
            line("copied", None, load_date, unit_price=nan)
            for load_date in ("2024-01-01", later_date)
        ),
        *(line("corrected", "O1", qty=qty) for qty in (1, 2)),
        line("corrected", "O1", file="b.csv"),
        *(line("tied", "O1", later_date, qty=qty) for qty in (1, None)),
        line("tied", "O1", file="b.csv"),
        *(line(None, "O1", qty=qty) for qty in (1, 1, 2)),
    ]
    return write_data_dir(tmp_path, raw_order_items=lines, raw_orders=[order(None)])


def test_key_audit_is_consistent_across_join_strategies(
    spark, resent_lines, either_join
):
    assert_same_rows(
        bronze_audits.duplicate_key_audit(spark, resent_lines),
        [
            ("raw_orders", 1, 1, 0, 0, 0, 0),
            ("raw_order_items", 12, 3, 4, 3, 2, 1),
            ("raw_delivery_logs", 0, 0, 0, 0, 0, 0),
            ("raw_customers", 0, 0, 0, 0, 0, 0),
        ],
    )


def test_compaction_is_consistent_across_join_strategies(
    spark, resent_lines, either_join
):
    compacted_df = exports.compact_bronze_items(spark, resent_lines)
    assert_matches_sql(
        compacted_df, crosscheck_sql("compact_bronze_items"), resent_lines
    )
    assert str(compacted_df.filter("item_id = 'single'").first().unit_price) == "0.0"
