"""Jobs that run the corpus operators with standard parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang) and, depending on the job, ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Jobs output
hashes in place of texts or token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.llm import neighbours
from larderlake.llm.decontamination import find_benchmark_items
from larderlake.llm.language import identify_languages, train_language_profiles
from larderlake.llm.licenses import find_licenses, train_license_model
from larderlake.llm.packing import pack_sequences
from larderlake.llm.secrets import CREDENTIAL_RULES, find_secrets
from larderlake.llm.sharding import Shards, reshard, row_size
from larderlake.llm.simhash import near_duplicate_groups
from larderlake.llm.substrings import deduplicate_substrings
from larderlake.llm.tokens import tokenize
from larderlake.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set reserved for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def default_tokenizer() -> str:
    """Return the path to the word-level tokenizer vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detected licence notice, its family and whether it matches a template."""
    docs = read_table(spark, data_dir, "documents")
    return find_licenses(docs, train_license_model(docs))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document match counts for each strong credential rule, and all matched spans.

    ``spans`` lists every finding as ``kind:start:end``, and ``base_sha256`` hashes the same list
    restricted to strong matches. ``n_linked`` counts weak matches detected through a nearby
    credential component.
    """
    strong_kinds = [rule.name for rule in CREDENTIAL_RULES if rule.strong]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_secrets(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_secrets(*strong_kinds)))
        .cast("long")
        .alias("n_linked"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50.

    ``calibrated_recall`` is the recall measured on a sample of the queries.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id % 50 = 0")
    calibration = neighbours.calibrate(index, queries, k=5)
    neighbours_df = neighbours.search(index, queries, k=5, visits=calibration.visits)
    return neighbours_df.withColumn("calibrated_recall", F.lit(calibration.recall))


def balanced_shards(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reshard the existing document files into eight shards of roughly equal byte size.

    Duplicate texts are co-located where balance allows. The result is read back from the new
    shards. ``law`` is the balancing metric, and ``grown_shard`` is null because shard assignment is
    not key-based.
    """
    source_shards = Shards.of_folder(spark, f"{data_dir.rstrip('/')}/documents.parquet")
    return (
        reshard(source_shards, [1] * 8, out_dir=out_dir, copies_together=True)
        .read()
        .select(
            "doc_id",
            row_size().alias("size"),
            F.zeroifnull(F.crc32("text")).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list their benchmark matches with spans and edit distances."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize(
        docs, tokenizer_file or default_tokenizer(), max_tokens=SEQUENCE_TOKENS
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return each document's word counts and remaining text hash."""
    normalized_text = F.btrim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction, and supporting terms and examples."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_terms",
        "evidence",
    )
