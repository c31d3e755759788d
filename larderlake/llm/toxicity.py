"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

With the full vocabulary, similarity would mostly reflect topic, so the vectors are restricted to
terms that are more frequent in texts labelled toxic. The search is exact within that vocabulary.
The neighbours cast a similarity-weighted vote and are returned as evidence.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larderlake.llm.block_max import BlockMaxIndex, SparseVector
from larderlake.llm.support import (
    sanitized_text,
    hash_sample,
    share,
    store,
    store_with_metrics,
    with_struct_fields,
)
from larderlake.llm.text import (
    NormalizedTexts,
    Words,
    iter_chunks,
    counts_to_offsets,
    map_text_chunks,
    splitmix64,
)
from larderlake.runtime import release_materialized

log = logging.getLogger(__name__)

_ASSESSMENT_SCHEMA = (
    "struct<score: double, toxic_terms: array<string>, "
    "evidence: array<struct<example_id: long, toxic: int, cosine: double>>>"
)
_EXAMPLES_SHOWN = 3
_SHINGLE_WORDS = 5
_SKETCH_SLOTS = 4
_NEAR_DUPLICATE_JACCARD = 0.8
# G-test critical values for p = 1e-5, 1e-4, 1e-3 and 1e-2.
_EVIDENCE_THRESHOLDS = (19.5, 15.1, 10.8, 6.6)


@dataclass(frozen=True)
class TermVocabulary:
    """The vocabulary ``terms`` and their inverse document frequencies."""

    terms: list[str]
    idf: np.ndarray

    def vectors(self, term_counts: pa.ListArray) -> list[SparseVector]:
        """Convert :func:`count_terms` output to unit vectors weighted ``(1 + ln count) * idf``."""
        terms, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
        doc_indices = pc.list_parent_indices(term_counts).to_numpy()
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]
        offsets = np.searchsorted(doc_indices, np.arange(len(term_counts) + 1)).tolist()
        return [
            (terms[start:end], weights[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]


class ToxicityModel:
    """A k-NN classifier over labelled examples, calibrated on leave-one-out votes."""

    def __init__(
        self, vocabulary: TermVocabulary, examples: pa.Table, neighbours: int
    ) -> None:
        self.space = vocabulary
        self.neighbours = neighbours
        vectors = vocabulary.vectors(examples["terms"].combine_chunks())
        # Cluster examples by their highest-weighted term to keep the block maxima low.
        top_terms = [
            terms[weights.argmax()] if len(terms) else -1 for terms, weights in vectors
        ]
        order = np.lexsort((examples["doc_id"].to_numpy(), top_terms))
        vectors = [vectors[i] for i in order]
        self.ids, self.labels = (
            examples[name].to_numpy()[order] for name in ("doc_id", "toxic")
        )
        self.base_rate = self.labels.mean() if len(order) else 0.0
        self.index = BlockMaxIndex(vectors, len(vocabulary.terms))
        votes = np.full(len(vectors), self.base_rate)
        for i, vector in enumerate(vectors):
            nearest, cosines = self.index.nearest(vector, neighbours + 1)
            others = np.flatnonzero(nearest != i)[:neighbours]
            votes[i] = self._vote(nearest[others], cosines[others])
        self.slope, self.intercept = _fit_platt_scaling(votes, self.labels)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score``, ``toxic_terms`` and ``evidence`` for each text."""
        votes = np.full(len(texts), self.base_rate)
        toxic_terms = [[]] * len(texts)
        evidence = [[]] * len(texts)
        for i, vector in enumerate(
            self.space.vectors(count_terms(texts, self.space.terms))
        ):
            if len(vector[0]):
                nearest, cosines = self.index.nearest(vector, self.neighbours)
                votes[i] = self._vote(nearest, cosines)
                toxic_terms[i] = [self.space.terms[term] for term in vector[0]]
                top_indices = nearest[:_EXAMPLES_SHOWN]
                evidence[i] = list(
                    zip(self.ids[top_indices], self.labels[top_indices], cosines)
                )
        fields = [
            ("example_id", pa.int64()),
            ("toxic", pa.int32()),
            ("cosine", pa.float64()),
        ]
        columns = {
            "score": pa.array(_sigmoid(self.slope * votes + self.intercept)),
            "toxic_terms": pa.array(toxic_terms, pa.list_(pa.string())),
            "evidence": pa.array(evidence, pa.list_(pa.struct(fields))),
        }
        return pa.record_batch(columns).to_struct_array()

    def _vote(self, nearest: np.ndarray, cosines: np.ndarray) -> float:
        """Average the neighbours' labels by squared cosine, with the base rate at weight 1."""
        weights = cosines**2
        return ((weights * self.labels[nearest]).sum() + self.base_rate) / (
            weights.sum() + 1
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    min_evidence: float | None = None,
    neighbours: int = 15,
) -> ToxicityModel:
    """Train on a sample of up to ``max_examples`` ``docs`` with ``toxic`` 0 or 1 in ``labels``.

    Terms are lowercase alphanumeric tokens. The vocabulary is the top ``max_terms`` by G-test
    statistic among those reaching ``min_evidence``. Small label sets cannot reach a strict
    threshold, so by default it is chosen by cross-validation. ``max_examples`` and ``max_terms``
    bound the broadcast size. Document frequencies are computed over all ``docs``.

    Label rows with a null are ignored, and conflicting labels for an id resolve to toxic.
    Near-duplicate examples are deduplicated, so that a frequently copied text neither biases term
    selection nor dominates a neighbourhood. Texts that only share a passage are all kept. If there
    are no toxic examples, every text scores 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    label_sample = F.broadcast(
        hash_sample(doc_labels, "doc_id", max_examples, doc_labels.count())
    )
    sample = texts.join(label_sample, "doc_id").groupBy("doc_id", "toxic")
    sample = store(sample.agg(F.min("text").alias("text")))
    examples, metrics = store_with_metrics(
        _deduplicate_examples(sample), toxic=F.sum("toxic")
    )

    term_stats = _term_evidence(examples, metrics["toxic"] or 0, metrics["rows"])
    thresholds = _EVIDENCE_THRESHOLDS if min_evidence is None else (min_evidence,)
    term_stats = term_stats.filter(
        F.greatest("evidence", F.array_max("left_out")) >= min(thresholds)
    )
    candidates = (
        term_stats.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    )
    threshold = _select_evidence_threshold(examples, candidates, thresholds)
    terms = [row.term for row in candidates if row.evidence >= threshold]
    if metrics["toxic"] and not terms:
        log.warning(
            "no term tells the toxic examples from the others: all texts will score alike"
        )
    vocabulary = TermVocabulary(
        terms, _inverse_document_frequencies(texts.select("text"), terms)
    )
    term_counts = map_text_chunks(
        partial(count_terms, terms=terms), "array<struct<term: long, count: long>>"
    )
    table = examples.select("doc_id", "toxic", term_counts.alias("terms")).toArrow()
    release_materialized(sample, examples)
    return ToxicityModel(vocabulary, table, neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of a toxic label for the whole text, and its explanation.

    ``toxic_terms`` lists the vocabulary terms in the text, and ``evidence`` the three nearest
    examples. A text with no vocabulary terms, including a null or empty one, scores the same as
    examples with none. The score depends only on the text, so identical texts get identical scores.
    No shuffle is required.
    """
    shared_model = share(docs.sparkSession, model)
    assessment = map_text_chunks(
        lambda texts: shared_model.value.assess(texts), _ASSESSMENT_SCHEMA
    )
    return with_struct_fields(docs, assessment, "score", "toxic_terms", "evidence")


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def count_terms(texts: pa.Array, terms: list[str]) -> pa.ListArray:
    """Return (term index, count) pairs for the ``terms`` found in each text, sorted by index."""
    words = _extract_terms(texts)
    term_ids = (
        pc.index_in(words.values, pa.array(terms, pa.string())).fill_null(-1).to_numpy()
    )
    stride = len(terms) + 1
    keys, counts = np.unique(
        (words.owners * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * stride).astype(np.int32)
    term_counts = pa.StructArray.from_arrays([keys % stride, counts], ["term", "count"])
    return pa.ListArray.from_arrays(offsets, term_counts)


def _extract_terms(texts: pa.Array) -> Words:
    return Words(pa.array(NormalizedTexts(texts).texts(), pa.string()))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples, verified by the Jaccard similarity of shingles."""
    pair_members = _find_duplicate_candidates(sample).select(
        "later", "first", F.explode(F.array("later", "first")).alias("doc_id")
    )
    left, right = F.col("both")[0], F.col("both")[1]
    overlap = F.size(F.array_intersect(left, right))
    duplicates = (
        sample.join(F.broadcast(pair_members), "doc_id")
        .select(
            "later",
            "first",
            map_text_chunks(_shingles, "array<long>").alias("shingles"),
        )
        .groupBy("later", "first")
        .agg(F.collect_list("shingles").alias("both"))
        .filter(
            _meets_jaccard_threshold(overlap, F.size(left) + F.size(right) - overlap)
        )
        .select(F.col("later").alias("doc_id"))
    )
    return sample.join(F.broadcast(duplicates), "doc_id", "anti")


def _find_duplicate_candidates(sample: DataFrame) -> DataFrame:
    """Pair each ``later`` example with the ``first`` of its label sharing a text hash or MinHash.

    Pairs too different in size to be near-duplicates are pruned, which keeps verification linear in
    the sample size, however long the ``first`` text is.
    """
    sketch = map_text_chunks(
        _minhash_sketches, "struct<size: long, minima: array<long>>"
    )
    hashes = F.posexplode(F.array_append("sketch.minima", F.col("whole"))).alias(
        "slot", "mark"
    )
    doc_hashes = (
        sample.select(
            "doc_id", "toxic", F.xxhash64("text").alias("whole"), sketch.alias("sketch")
        )
        .select("toxic", F.struct("doc_id", "sketch.size").alias("later"), hashes)
        .dropna(subset="mark")
    )
    first_per_hash = doc_hashes.groupBy("toxic", "slot", "mark").agg(
        F.min("later").alias("first")
    )
    size_cols = ("later.size", "first.size")
    return (
        doc_hashes.join(F.broadcast(first_per_hash), ["toxic", "slot", "mark"])
        .filter(_meets_jaccard_threshold(F.least(*size_cols), F.greatest(*size_cols)))
        .select(
            F.col("later.doc_id").alias("later"), F.col("first.doc_id").alias("first")
        )
        .filter(F.col("later") != F.col("first"))
        .distinct()
    )


def _meets_jaccard_threshold(overlap: Column, union_size: Column) -> Column:
    """Check the ratio, treating 0/0 as 1: texts with no shingles are only paired if identical."""
    return (
        F.coalesce(F.try_divide(overlap, union_size), F.lit(1.0))
        >= _NEAR_DUPLICATE_JACCARD
    )


def _shingles(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashes of each text's five-word shingles."""
    words = _extract_terms(texts)
    hashes = words.window_hashes(_SHINGLE_WORDS).view(np.int64)
    counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
    per_doc = [
        np.unique(hashes[start : start + n]) for start, n in zip(words.offsets, counts)
    ]
    offsets = counts_to_offsets([len(shingles) for shingles in per_doc]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(per_doc))


def _minhash_sketches(texts: pa.Array) -> pa.StructArray:
    shingles = _shingles(texts)
    hashes = shingles.flatten().to_numpy().view(np.uint64)
    doc_indices = pc.list_parent_indices(shingles).to_numpy()
    sizes = np.bincount(doc_indices, minlength=len(texts))
    minima = np.full((_SKETCH_SLOTS, len(texts)), np.iinfo(np.int64).max)
    for slot in range(_SKETCH_SLOTS):
        np.minimum.at(
            minima[slot], doc_indices, splitmix64(hashes + slot).view(np.int64)
        )
    values = pa.array(minima.T.ravel(), mask=(sizes == 0).repeat(_SKETCH_SLOTS))
    signatures = pa.FixedSizeListArray.from_arrays(values, _SKETCH_SLOTS).cast(
        pa.list_(pa.int64())
    )
    return pa.StructArray.from_arrays([sizes, signatures], ["size", "minima"])


def _term_evidence(examples: DataFrame, n_toxic: int, n_docs: int) -> DataFrame:
    """Compute the G-test statistic for each term that is overrepresented in toxic examples.

    ``left_out`` holds it with one example containing the term omitted: non-toxic, then toxic.
    """
    doc_freqs = (
        examples.mapInArrow(
            _count_document_frequencies, "term string, toxic long, holders long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders"))
        .filter(F.col("toxic") * n_docs > F.col("holders") * n_toxic)
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("holders")
    loo_stats = (
        F.when(
            count > 0,
            _g_test(toxic_freq - label, doc_freq - 1, n_toxic - label, n_docs - 1),
        ).otherwise(0)
        for label, count in enumerate((doc_freq - toxic_freq, toxic_freq))
    )
    g_stat = _g_test(toxic_freq, doc_freq, n_toxic, n_docs)
    return doc_freqs.select(
        "term", g_stat.alias("evidence"), F.array(*loo_stats).alias("left_out")
    )


def _g_test(toxic_freq: Column, doc_freq: Column, n_toxic: int, n_docs: int) -> Column:
    cells = (
        (toxic_freq, doc_freq * n_toxic),
        (doc_freq - toxic_freq, doc_freq * (n_docs - n_toxic)),
        (n_toxic - toxic_freq, (n_docs - doc_freq) * n_toxic),
        (
            n_docs - n_toxic - doc_freq + toxic_freq,
            (n_docs - doc_freq) * (n_docs - n_toxic),
        ),
    )
    summands = (
        F.when(obs > 0, obs * F.log(obs * n_docs / margins)) for obs, margins in cells
    )
    return F.when(
        toxic_freq * n_docs > doc_freq * n_toxic, 2 * sum(map(F.zeroifnull, summands))
    ).otherwise(0)


def _select_evidence_threshold(
    examples: DataFrame, candidates: list[Row], thresholds: Sequence[float]
) -> float:
    """Return the strictest of the ``thresholds`` that minimize leave-one-out validation errors.

    An example is predicted toxic if one of its terms reaches the threshold on the other examples.
    """
    if len(thresholds) == 1 or not candidates:
        return max(thresholds)
    terms = [row.term for row in candidates]
    loo_stats = np.array([row.left_out for row in candidates])

    def compute_max_evidence(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, terms)
        maxima = np.zeros((len(texts), 2))
        term_ids = term_counts.flatten().field("term").to_numpy()
        np.maximum.at(
            maxima, pc.list_parent_indices(term_counts).to_numpy(), loo_stats[term_ids]
        )
        return pa.array(maxima.tolist(), pa.list_(pa.float64()))

    max_evidence = F.get(
        map_text_chunks(compute_max_evidence, "array<double>"), F.col("toxic")
    )
    labels, evidence = (
        col.to_numpy()
        for col in examples.select("toxic", max_evidence).toArrow().columns
    )
    return min(
        thresholds, key=lambda t: (np.count_nonzero((evidence >= t) != labels), -t)
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = _extract_terms(chunk["text"])
        encoded = words.values.dictionary_encode()
        keys = pc.unique(
            encoded.indices.to_numpy() * np.int64(len(chunk)) + words.owners
        )
        term_ids, doc_indices = np.divmod(keys.to_numpy(), len(chunk))
        toxic_freqs = np.bincount(
            term_ids, chunk["toxic"].to_numpy()[doc_indices]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "toxic": toxic_freqs,
                "holders": np.bincount(term_ids),
            }
        )


def _inverse_document_frequencies(texts: DataFrame, terms: list[str]) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms), np.int64)
        for chunk in iter_chunks(batches):
            term_ids = (
                count_terms(chunk["text"], terms).flatten().field("term").to_numpy()
            )
            doc_freqs += np.bincount(term_ids, minlength=len(terms))
        yield pa.record_batch({"term": np.arange(len(terms)), "holders": doc_freqs})

    doc_freqs = np.zeros(len(terms))
    counts = (
        texts.mapInArrow(count_partition, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    for term_id, doc_freq in counts.collect():
        doc_freqs[term_id] = doc_freq
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map a vote to toxic log odds."""
    n_toxic = labels.sum()
    if not n_toxic:
        return 0.0, -np.inf
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.diag([1e-2, 1e-9])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T @ (inputs * (probabilities * (1 - probabilities))[:, None]) + ridge
        )
        gradient = inputs.T @ (targets - probabilities) - ridge @ coefficients
        coefficients += np.linalg.solve(hessian, gradient).clip(-2, 2)
    if coefficients[0] < 0:
        return 0.0, np.log(targets.mean() / (1 - targets.mean()))
    return coefficients[0], coefficients[1]
