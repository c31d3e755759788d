"""Tests for keyed upserts, using a dictionary with the same updates as a reference model."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from larderlake.operators.joins import KeySet
from larderlake.operators.upsert import (
    create,
    join_previous_rows,
    read_keyed_table,
    replace_keys,
    write_changes,
    upsert,
)
from larderlake.runtime import materialize
from larderlake.sources.files import Folder
from larderlake.sources.tables import Table
from tests.builders import make_df
from tests.support import assert_same_rows, reading_under

SCHEMA = "id string, value int, _ingested_date date"
WEEKS = [date(2024, 1, 1) + timedelta(weeks=offset) for offset in range(3)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path))


def check_random_batches(spark, table, *, name_keys):
    def upsert_batch(batch):
        df = make_df(spark, SCHEMA, batch.values())
        return upsert(table, df, "id", keys_from=df.union(df) if name_keys else None)

    rng, model = random.Random(3), {}
    for _ in range(3):
        keys = [None, *rng.sample(["", " ", "a", "A", "b", "c", "d", "e"], 5)]
        batch = {key: (key, rng.choice([None, 1]), rng.choice(WEEKS)) for key in keys}
        null_row = (None, None, None)
        assert_same_rows(
            upsert_batch(batch).selectExpr(
                "id", "previous.value AS was", "previous._ingested_date"
            ),
            [
                (key, *model.get(key, null_row)[1:])
                for key in batch
                if batch[key] != model.get(key)
            ],
        )
        model.update(batch)
        assert_same_rows(read_keyed_table(table), model.values())
    assert upsert_batch(batch).isEmpty()
    assert_same_rows(read_keyed_table(table), model.values())


def test_upsert_updates_inserts_and_preserves_rows(spark, table, either_join):
    check_random_batches(spark, table, name_keys=True)


def test_upsert_with_full_table_comparison_matches_reference_model(spark, table):
    check_random_batches(spark, table, name_keys=False)


def make_numbered_rows(spark, numbers, value=1):
    return make_df(
        spark, SCHEMA, [(f"K{number:04}", value, WEEKS[0]) for number in numbers]
    )


def test_single_row_update_rewrites_only_one_file(spark, table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    upsert(table, make_numbered_rows(spark, range(800)), "id")
    files_before = set(table.read().inputFiles())
    update_df = make_numbered_rows(spark, [300], value=2)
    upsert(table, update_df.union(make_numbered_rows(spark, [5, 700])), "id")
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_same_rows(
        read_keyed_table(table).groupBy("value").count(), [(1, 799), (2, 1)]
    )


def test_updated_key_range_is_rewritten_in_one_pass(spark, table):
    row_count = 20_000
    key_expr = "string(nullif(id, 0)) AS id"
    df = spark.range(row_count, numPartitions=1).selectExpr(
        key_expr, "sha2(string(id), 512) AS value"
    )
    create(table, df, "id")
    batch_df = make_df(
        spark, "id string, value string", [(None, "a"), ("7", None), ("", "b")]
    )
    matched_df = materialize(join_previous_rows(table, batch_df, "id"))
    with reading_under(spark, 1.5 * row_count):
        write_changes(table, matched_df, "id")
    assert_same_rows(read_keyed_table(table), df.filter("id != '7'").union(batch_df))


def test_small_insert_batches_are_compacted_into_one_file(spark, table):
    for number in range(3):
        upsert(table, make_numbered_rows(spark, [number]), "id")
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 3)


def test_replace_keys_updates_inserts_and_deletes(spark, table, either_join):
    upsert(
        table,
        make_df(spark, SCHEMA, [(key, 1, WEEKS[0]) for key in (None, *"abc")]),
        "id",
    )
    keys = KeySet.of(make_df(spark, "id string", [[None], ["a"], ["b"], ["d"]]), "id")
    replace_keys(
        table, keys, make_df(spark, SCHEMA, [(key, 2, WEEKS[0]) for key in "ad"])
    )
    assert_same_rows(
        read_keyed_table(table).select("id", "value"), [("a", 2), ("c", 1), ("d", 2)]
    )


def test_replayed_upsert_skips_write_and_returns_same_changes(spark, table):
    upsert(
        table, make_df(spark, SCHEMA, [("a", 5, WEEKS[0]), ("b", 5, WEEKS[0])]), "id"
    )
    batch_df = make_df(
        spark, SCHEMA, [("a", 4, WEEKS[0]), ("b", 6, WEEKS[0]), ("c", 0, WEEKS[0])]
    )
    for _ in range(2):
        changes_df = upsert(
            table, batch_df, "id", replace_if=F.expr("value > previous.value"), tag="b1"
        )
        assert_same_rows(
            changes_df.select("id", "previous.value"), [("b", 5), ("c", None)]
        )
        assert len(Folder(spark, table.work_path).names("*.done")) == 2
    assert_same_rows(
        read_keyed_table(table).select("id", "value"), [("a", 5), ("b", 6), ("c", 0)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    upsert(table, make_df(spark, SCHEMA, [("a", 1, WEEKS[0])]), "id")

    def inject_failure(*args):
        raise OSError("planned failure")

    monkeypatch.setattr(Folder, "write_text", inject_failure)
    with pytest.raises(OSError, match="planned failure"):
        upsert(
            table,
            make_df(spark, SCHEMA, [("a", 2, WEEKS[0]), ("b", 2, WEEKS[1])]),
            "id",
        )
    assert_same_rows(read_keyed_table(table), [("a", 1, WEEKS[0])])
