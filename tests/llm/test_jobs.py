"""Test the corpus jobs and pipeline on sample and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larderlake.llm import jobs
from larderlake.llm.secrets import REDACTION_MARKER
from larderlake.runtime import run_concurrently, materialize
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.llm.test_secrets import HEX, strong_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substrings import reference_substring_dedup
from tests.support import assert_same_rows

EXPECTED_SCHEMAS = {
    "license_scan": "doc_id bigint, paragraph int, family string, probability double",
    "secret_scan": (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "nearest_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "balanced_shards": (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    "benchmark_contamination": "doc_id bigint, contaminated boolean, n_matches bigint",
    "packed_sequences": (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint"
    ),
    "substring_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "language_id": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}


def read_table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    """Return each document-level job's output joined to the source documents."""

    def run_job(name: str):
        df = getattr(jobs, name)(spark, medium_dir)
        if name in ("license_scan", "secret_scan"):
            assert not re.search(
                "Python|Arrow", df._jdf.queryExecution().sparkPlan().toString()
            )
        return (
            df.toArrow()
            .to_pandas()
            .merge(read_table(medium_dir, "documents"), on="doc_id")
        )

    job_names = sorted(
        EXPECTED_SCHEMAS.keys() - {"nearest_neighbours", "packed_sequences"}
    )
    return dict(zip(job_names, run_concurrently(spark, run_job, job_names)))


@pytest.fixture(scope="module")
def no_corpus(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no corpus")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        filename = f"{name}.parquet"
        pq.write_table(
            pq.read_schema(Path(small_dir, filename)).empty_table(), data_dir / filename
        )
    return str(data_dir)


@pytest.mark.parametrize("name", [*EXPECTED_SCHEMAS, "pipeline"])
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, side_by_side, no_corpus, tokenizer_dir, name
):
    def check(name):
        df = getattr(jobs, name, corpus_pipeline.run)(spark, no_corpus)
        expected_schema = EXPECTED_SCHEMAS.get(
            name, EXPECTED_SCHEMAS["packed_sequences"]
        )
        assert (
            ", ".join(map(" ".join, df.dtypes)).startswith(expected_schema)
            and df.collect() == []
        )

    side_by_side(check)


def test_digests_match_reference_implementations(results):
    for row in results["secret_scan"].itertuples():
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in strong_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            serialized.count("assign"),
            serialized.count("hex"),
        )
    for row in results["simhash_groups"][::10].itertuples():
        assert row.fingerprint == f"{reference_fingerprint(row.text) % 2**64:016x}"
    dedup_pdf = results["substring_dedup"]
    expected = reference_substring_dedup(zip(dedup_pdf.doc_id, dedup_pdf.text), 20)
    for row in dedup_pdf.itertuples():
        num_removed, retained_words = expected[row.doc_id]
        assert row.n_removed == num_removed
        assert row.kept_sha256 == hashlib.sha256(b" ".join(retained_words)).hexdigest()


def test_eight_shards_are_balanced_by_byte_size(results):
    shards_pdf = results["balanced_shards"]
    assert list(shards_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in shards_pdf.text
    ]
    sizes = shards_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.01 * sizes.min()


def test_detects_all_verbatim_benchmark_items_and_license_notices(results, medium_dir):
    docs_pdf = results["benchmark_contamination"]
    items = read_table(medium_dir, "benchmark").text
    contains_item = docs_pdf.text.map(lambda text: any(item in text for item in items))
    assert contains_item.any() and docs_pdf.contaminated[contains_item].all()
    assert docs_pdf.contaminated[~contains_item].mean() < 0.005
    licensed_ids = docs_pdf.doc_id[
        docs_pdf.text.str.contains("License|rights reserved")
    ]
    assert set(results["license_scan"].query("confirmed").doc_id) == set(licensed_ids)


def test_language_and_toxicity_accuracy_on_held_out_documents(results, medium_dir):
    language_pdf = results["language_id"].query("held_out")
    assert all(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in language_pdf.doc_id
    )
    assert (language_pdf.lang_pred == language_pdf.lang).mean() > 0.98
    toxicity_pdf = (
        results["toxicity_scores"]
        .query("held_out")
        .merge(read_table(medium_dir, "labels"))
    )
    assert (toxicity_pdf.predicted == toxicity_pdf.toxic).mean() > 0.92
    assert toxicity_pdf.predicted[toxicity_pdf.toxic == 1].mean() > 0.5


def test_rerun_skips_completed_stages(spark, small_dir, tmp_path, monkeypatch):
    def filter_even_ids(spark, df, data_dir):
        calls.append("even")
        return df.where("doc_id % 2 = 0")

    calls = []
    stages = [
        ("even", filter_even_ids),
        ("ids", lambda spark, df, _: df.select("doc_id")),
    ]
    for num_stages in (1, 2):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:num_stages])
        result_df = corpus_pipeline.run(spark, small_dir, out_dir=str(tmp_path))
    expected = [
        [doc_id]
        for doc_id in read_table(small_dir, "documents").doc_id
        if doc_id % 2 == 0
    ]
    assert_same_rows(result_df, expected)
    assert calls == ["even"]


def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, medium_dir, tokenizer_dir
):
    item = read_table(medium_dir, "benchmark").text[0]
    duplicate_text = random_text("copied", 20_000)
    toxic_text = " ".join(jobs.toxicity_model(spark, medium_dir).space.terms[:4])
    rows = [
        (1, toxic_text),
        (2, duplicate_text),
        (3, f"{duplicate_text} more"),
        (4, f"Quiz: {item}"),
    ]
    rows += [(5, None), (6, "")] + [(7, f"key {HEX}")] * 2 + [(None, "no id")]
    docs_df = with_clashing_columns(documents(spark, rows))
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    expected_ids_by_stage = [[2, 3, 4, 5, 6, 7, 7], [2, 4, 5, 7], [2, 5, 7], [2, 5, 7]]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df, input_dtypes = (
            materialize(stage(spark, docs_df, medium_dir)),
            docs_df.dtypes,
        )
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(docs_df.select("doc_id"), zip([*expected, None]))
    redacted_df = docs_df.where("doc_id = 7").select("text", "n_chars")
    assert_same_rows(
        redacted_df, [(f"key {REDACTION_MARKER}", 4 + len(REDACTION_MARKER))]
    )
    packed_df = corpus_pipeline.packed_into_sequences(spark, docs_df, medium_dir)
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), docs_df.select("doc_id")
    )
