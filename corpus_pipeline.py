"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is written as Parquet and read
back as the next stage's ``docs``. ``data_dir`` holds the input tables for ``larderlake.llm.jobs``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.llm import jobs
from larderlake.llm.decontamination import drop_contaminated
from larderlake.llm.packing import pack_sequences
from larderlake.llm.secrets import REDACTION_MARKER, redact_secrets
from larderlake.llm.simhash import drop_near_duplicates
from larderlake.llm.tokens import tokenize
from larderlake.llm.toxicity import drop_toxic
from larderlake.runtime import short_lived_stages
from larderlake.sources.lake import resolve_output_dir
from larderlake.sources.tables import Table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(
        docs, jobs.toxicity_model(spark, data_dir), threshold=jobs.TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster; null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the benchmark table in ``data_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, data_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact credentials and, if ``n_chars`` is present, recompute it for redacted documents."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    redacted_length = F.when(
        F.contains("text", F.lit(REDACTION_MARKER)), F.length("text")
    )
    return redacted.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids`` and sequence position."""
    chunks = tokenize(docs, jobs.default_tokenizer(), max_tokens=jobs.SEQUENCE_TOKENS)
    packed = pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_TOKENS
    )
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("secret_scans", with_secrets_redacted),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all :data:`STAGES` on the documents in ``data_dir`` and return the final output.

    Each stage is checkpointed under its name in ``out_dir``, by default a new scratch directory.
    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    docs = jobs.read_table(spark, data_dir, "documents")
    out_dir = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        stage_table = Table(spark, f"{out_dir}/{name}")
        if not stage_table.exists():
            with short_lived_stages(spark):
                stage_table.append(stage(spark, docs, data_dir))
        docs = stage_table.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.data_dir, out_dir=args.out_dir)


if __name__ == "__main__":
    main()
