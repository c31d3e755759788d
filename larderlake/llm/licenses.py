"""Detect licence notices with a trained paragraph classifier, using only Spark SQL.

A multinomial logistic regression over unigrams and bigrams predicts a paragraph's licence family,
or labels it unknown. Each prediction is then confirmed against the templates of that family. The
fitted model has a few thousand weights and is embedded in the query plan as a literal, so inference
needs no joins or shuffles.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.llm.license_texts import (
    STOP_WORDS,
    HARD_NEGATIVES,
    QUALIFIERS,
    TEMPLATES,
)
from larderlake.llm.support import sanitized_text, hash_sample, store
from larderlake.runtime import release_materialized

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *TEMPLATES)

# A paragraph ends at a newline that follows a sentence or precedes a line without words.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|(?=[\x20\t\r#*/]*\n))"

_NUM_VARIANTS = 24
_NGRAMS_PER_BUCKET = 2
_TEMPERATURES = (0.3, 0.4, 0.5, 0.6, 0.8, 1.0, 1.25, 1.5, 2.0)
_UNKNOWN_SHIFTS = tuple(step / 2 for step in range(-6, 7))


@dataclass(frozen=True)
class LicenseModel:
    """Per-class weights for each n-gram in the vocabulary, plus calibration parameters."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    template_pairs: dict[str, list[list[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, ngrams: Column) -> Column:
        """Return the uncalibrated logit for each class in :data:`CLASSES`."""
        # Spark map lookups are linear scans, so hash the weights into many small buckets.
        buckets = [{} for _ in range(len(self.weights) // _NGRAMS_PER_BUCKET + 1)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        table = _json_literal(buckets, "array<map<string, array<double>>>")

        def lookup_weights(ngram: Column) -> Column:
            return F.try_element_at(
                table[(F.crc32(ngram) % len(buckets)).cast("int")], ngram
            )

        return F.aggregate(
            F.filter(F.transform(ngrams, lookup_weights), F.isnotnull),
            _json_literal(self.intercepts, "array<double>"),
            lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
        )


def train_license_model(docs: DataFrame, *, background_docs: int = 200) -> LicenseModel:
    """Train the classifier on augmented templates, with ordinary prose as the unknown class.

    Negative examples are a fixed list of hard negatives plus up to ten paragraphs from each of
    ``background_docs`` documents sampled from ``docs``, which may be empty. A quarter of the
    examples is held out to calibrate a temperature and a logit shift for the unknown class.
    """
    spark = docs.sparkSession
    texts = [(0, text) for text in HARD_NEGATIVES]
    texts += [
        (CLASSES.index(name), text)
        for name, group in TEMPLATES.items()
        for text in group
    ]
    sources = _rows(spark, texts).select("label", "text", _words("text").alias("words"))
    template_bigrams = {name: [] for name in TEMPLATES}
    for label, bigrams in (
        sources.filter("label > 0").select("label", _bigrams("words")).collect()
    ):
        template_bigrams[CLASSES[label]].append(bigrams)

    negatives = _sample_negative_examples(docs, background_docs, template_bigrams)
    examples = _augment_examples(sources).unionByName(negatives)
    examples = store(
        examples.select("label", "held_out", _ngrams("words").alias("grams"))
    )
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer = vectorizer.fit(sources.select(_ngrams("words").alias("grams")))
    estimator = LogisticRegression(
        regParam=3e-4, standardization=False, maxIter=100, tol=1e-3
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
    weights = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    model = LicenseModel(
        dict(zip(vectorizer.vocabulary, weights)),
        lr_model.interceptVector.toArray().tolist(),
        template_bigrams,
    )
    model = _calibrate_model(model, examples.filter("held_out"))
    release_materialized(examples)
    return model


def find_licenses(
    docs: DataFrame, model: LicenseModel, *, min_overlap: float = 0.6
) -> DataFrame:
    """Return one row per paragraph whose probability of being a licence notice exceeds 0.5.

    Each row has the ``doc_id``, the zero-based ``paragraph`` index, its text as ``notice``, the
    predicted ``family`` and its ``probability``, and the ``unknown_probability``.
    ``template_overlap`` is the highest fraction of a template's bigrams found in the paragraph,
    across that family's templates. A finding is ``confirmed`` if this is at least ``min_overlap``.
    Ties between families are broken by their order in :data:`CLASSES`.

    Null and empty texts produce no rows. Null ids are passed through, and duplicate rows produce
    duplicate findings. All other columns are dropped.
    """
    # A paragraph with no vocabulary words scores only the intercepts, which predict unknown.
    vocabulary = {word for ngram in model.weights for word in ngram.split()} - set(
        STOP_WORDS
    )
    in_vocabulary = _sql_in(
        "word", sorted(word for word in vocabulary if not word.isdigit())
    )
    probabilities = _softmax(model.temperature, model.unknown_shift)
    family_probs = F.slice("probabilities", 2, len(TEMPLATES))
    predicted_label = F.array_position(family_probs, F.array_max(family_probs)).cast(
        "int"
    )
    templates = _json_literal(model.template_pairs, "map<string, array<array<string>>>")
    return (
        _split_paragraphs(docs)
        .select("*", _evaluate_once(_words("text"), "words"))
        .filter(f"exists(words, word -> {in_vocabulary})")
        .select("*", _evaluate_once(model.logits(_ngrams("words")), "logits"))
        .select("*", _evaluate_once(probabilities, "probabilities"))
        .filter("probabilities[0] < 0.5")
        .select("*", _evaluate_once(_bigrams("words"), "pairs"))
        .withColumn("family", _json_literal(CLASSES, "array<string>")[predicted_label])
        .select(
            "doc_id",
            "paragraph",
            "family",
            F.array_max(family_probs).alias("probability"),
            F.col("probabilities")[0].alias("unknown_probability"),
            _max_template_overlap(templates[F.col("family")]).alias("template_overlap"),
            F.btrim("text", F.lit(" \t\r\n")).alias("notice"),
        )
        .withColumn("confirmed", F.col("template_overlap") >= min_overlap)
    )


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _rows(spark: SparkSession, labeled_texts: list[tuple[int, str]]) -> DataFrame:
    records = [{"label": label, "text": text} for label, text in labeled_texts]
    rows = _json_literal(records, "array<struct<label: int, text: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _evaluate_once(value: Column, name: str) -> Column:
    """Wrap ``value`` in a generator so the optimizer can't inline it at every reference."""
    return F.explode(F.array(value)).alias(name)


def _sql_in(expr: str, values: list[str]) -> str:
    return f"{expr} IN ({', '.join(map(repr, values))})"


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split(sanitized_text(), _PARAGRAPH_END_PATTERN))
    return docs.select("doc_id", paragraphs.alias("paragraph", "text"))


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), "")


def _is_content_word(word_expr: str) -> str:
    return f"NOT ({_sql_in(word_expr, STOP_WORDS)} OR {word_expr} < 'a')"


def _bigrams(words: str) -> Column:
    """Return distinct bigrams, excluding those where both tokens are stop words or numbers."""
    bigram = f"if({_is_content_word('a')} OR {_is_content_word('b')}, concat(a, ' ', b), NULL)"
    bigrams = F.expr(
        f"zip_with({words}, slice({words}, 2, size({words})), (a, b) -> {bigram})"
    )
    return F.array_distinct(F.filter(bigrams, F.isnotnull))


def _ngrams(words: str) -> Column:
    content_words = F.expr(f"filter({words}, word -> {_is_content_word('word')})")
    return F.concat(F.array_distinct(content_words), _bigrams(words))


def _max_template_overlap(templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in the ``pairs`` column."""
    return F.array_max(
        F.transform(
            templates,
            lambda tmpl: F.size(F.array_intersect("pairs", tmpl)) / F.size(tmpl),
        )
    )


def _softmax(temperature: Column | float, unknown_shift: Column | float) -> Column:
    """Convert the ``logits`` column to calibrated probabilities."""

    def exponentiate(logit: Column, label: Column) -> Column:
        shifted = logit + F.when(label == 0, unknown_shift).otherwise(0.0)
        return F.exp((shifted - F.array_max("logits")) / temperature)

    exp_logits = F.transform("logits", exponentiate)
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def _augment_examples(sources: DataFrame) -> DataFrame:
    """Generate variants of each source with 0-20% word dropout, never dropping a qualifier.

    A hard negative is held out with all its variants, since inference only sees new negatives.
    """
    variant = F.col("variant")

    def should_keep(word: Column, position: Column) -> Column:
        percentile = F.pmod(F.xxhash64("text", variant, position), F.lit(100))
        return (percentile >= variant % 3 * 10) | word.isin(*QUALIFIERS)

    split_key = F.when(F.col("label") == 0, F.crc32("text")).otherwise(variant)
    return sources.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(_NUM_VARIANTS)))
    ).select(
        "label",
        (split_key % 4 == 0).alias("held_out"),
        F.filter("words", should_keep).alias("words"),
    )


def _sample_negative_examples(
    docs: DataFrame, max_docs: int, template_bigrams: dict
) -> DataFrame:
    """Sample corpus paragraphs as negative examples, excluding any that resemble a template."""
    templates = [bigrams for group in template_bigrams.values() for bigrams in group]
    return (
        _split_paragraphs(
            hash_sample(docs.select("doc_id", "text"), "doc_id", max_docs, docs.count())
        )
        .filter("paragraph < 10")
        .select("text", _evaluate_once(_words("text"), "words"))
        .select("*", _evaluate_once(_bigrams("words"), "pairs"))
        .filter(
            _max_template_overlap(_json_literal(templates, "array<array<string>>"))
            < 0.3
        )
        .select(
            F.lit(0).alias("label"),
            (F.crc32("text") % 4 == 0).alias("held_out"),
            "words",
        )
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Return the model with the temperature and shift that minimize held-out log loss."""
    label_prob = _softmax(F.col("temperature"), F.col("unknown_shift"))[F.col("label")]
    best = (
        held_out.groupBy("label", model.logits(F.col("grams")).alias("logits"))
        .count()
        .withColumn(
            "temperature", F.explode(_json_literal(_TEMPERATURES, "array<double>"))
        )
        .withColumn(
            "unknown_shift", F.explode(_json_literal(_UNKNOWN_SHIFTS, "array<double>"))
        )
        .groupBy("temperature", "unknown_shift")
        .agg(F.sum(-F.col("count") * F.log(label_prob + 1e-12)).alias("loss"))
        .orderBy("loss", "temperature", "unknown_shift")
        .first()
    )
    return replace(
        model, temperature=best.temperature, unknown_shift=best.unknown_shift
    )
