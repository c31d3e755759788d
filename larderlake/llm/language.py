"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
maps to a random vector of +1 and -1. An n-gram is encoded by rotating its letter vectors by position
and multiplying them (binding), and a text by summing its n-gram vectors (bundling). A language's
prototype is the sum of its text vectors. Texts are classified by cosine similarity to the prototypes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderlake.llm.support import sanitized_text, share, with_struct_fields
from larderlake.llm.text import (
    NormalizedTexts,
    iter_chunks,
    map_text_chunks,
    ranges,
    splitmix64,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BYTES_PER_BATCH = 2**21
_NGRAMS_PER_BATCH = 512
_TEXTS_PER_BATCH = 64


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as vectors using character n-grams. ``dimensions`` must be a multiple of 64.

    Letter vectors are hashed from code points, so any task can compute them for any script.
    """

    dimensions: int = 2048
    gram_letters: int = 3

    def letter_bits(self, code_points: np.ndarray, position: int) -> np.ndarray:
        """Return bit-packed letter vectors for one n-gram position. A set bit represents -1."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        hashes = splitmix64(splitmix64(code_points.astype(np.uint64))[:, None] + lanes)
        return np.roll(hashes.astype("<u8").view(np.uint8), position, axis=1)

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the texts' n-gram vectors by group, returning one row per zero-based group id."""
        normalized = NormalizedTexts(texts, str.isalpha)
        ngrams_per_text = np.maximum(
            np.diff(normalized.offsets) - self.gram_letters + 1, 0
        )
        starts = ranges(normalized.offsets[:-1], ngrams_per_text)
        keys = np.zeros(
            max(len(normalized.points) - self.gram_letters + 1, 0), np.uint64
        )
        for position in range(self.gram_letters):
            keys *= 0x110001
            keys += normalized.points[position : position + len(keys)]
        encoded = pa.array(keys[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        vocab_size = len(encoded.dictionary)
        ngram_offsets = np.zeros(vocab_size, np.int64)
        ngram_offsets[ngram_ids] = starts
        num_groups = int(group_ids.max()) + 1
        counts = np.bincount(
            ngram_ids * num_groups + np.repeat(group_ids, ngrams_per_text),
            minlength=vocab_size * num_groups,
        )
        counts = counts.reshape(vocab_size, num_groups)

        # Encode each distinct n-gram once. Multiplying bit-packed signs is equivalent to XOR.
        negative_counts = np.zeros((num_groups, self.dimensions))
        for batch_start in range(0, vocab_size, _NGRAMS_PER_BATCH):
            batch = slice(batch_start, batch_start + _NGRAMS_PER_BATCH)
            ngram_bits = 0
            for position in range(self.gram_letters):
                ngram_bits ^= self.letter_bits(
                    normalized.points[ngram_offsets[batch] + position], position
                )
            sign_bits = np.unpackbits(ngram_bits, axis=1).astype(np.float32)
            negative_counts += counts[batch].T.astype(np.float32) @ sign_bits
        return counts.sum(axis=0)[:, None] - 2 * negative_counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained profiles with one row of ``prototypes`` per entry in the sorted ``languages`` list."""

    encoder: NgramEncoder
    languages: list[str]
    prototypes: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language (``lang_pred``) and similarity ``score``."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.languages and len(valid_indices):
            vectors = self.encoder.bundle(
                texts.take(valid_indices), np.arange(len(valid_indices))
            )
            norms = [
                np.linalg.norm(matrix, axis=1) for matrix in (vectors, self.prototypes)
            ]
            similarities = vectors @ self.prototypes.T / np.maximum(np.outer(*norms), 1)
            predictions[valid_indices] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[valid_indices] = similarities.max(axis=1).clip(0, 1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_profiles(
    examples: DataFrame, encoder: NgramEncoder = NgramEncoder()
) -> LanguageProfiles:
    """Build one prototype per non-null ``lang`` by summing the vectors of its ``text`` values.

    Each task pre-aggregates to one vector per language, so a dominant language does not cause skew.
    The sums are integers and are independent of partitioning. Rows are not deduplicated.
    """
    labelled_df = examples.dropna(subset="lang").select(
        F.col("lang").cast("string"), sanitized_text()
    )
    labelled_df = labelled_df.toDF("lang", "text")
    language_rows = (
        labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, too many to be languages"
        )
    languages = sorted(row.lang for row in language_rows)
    aggregate_partition = partial(
        _sum_language_vectors, encoder=encoder, languages=languages
    )
    sums = (
        labelled_df.mapInArrow(aggregate_partition, "cell long, total long")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    # Quantize to small integers so dot products are exact and identical texts get the same score.
    max_abs = np.abs(prototypes).max(axis=1, keepdims=True, initial=1)
    return LanguageProfiles(encoder, languages, np.round(prototypes / max_abs * 2**15))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the full text's cosine similarity to the nearest prototype.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if
    ``profiles`` has no languages. Ties are broken by language name. No shuffle is required.
    """
    broadcast_profiles = share(docs.sparkSession, profiles)
    prediction = map_text_chunks(
        lambda texts: broadcast_profiles.value.nearest(texts),
        "struct<lang_pred: string, score: double>",
        rows=_TEXTS_PER_BATCH,
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")


def _sum_language_vectors(
    batches: Iterable[pa.RecordBatch], encoder: NgramEncoder, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for chunk in iter_chunks(batches, _BYTES_PER_BATCH):
        encoded_langs = chunk["lang"].dictionary_encode()
        vectors = encoder.bundle(chunk["text"], encoded_langs.indices.to_numpy())
        for language, vector in zip(encoded_langs.dictionary.to_pylist(), vectors):
            totals[language] += vector.astype(np.int64)
    for language, total in totals.items():
        flat_indices = languages.index(language) * encoder.dimensions + np.arange(
            encoder.dimensions
        )
        yield pa.record_batch({"cell": flat_indices, "total": total})
