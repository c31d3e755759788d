"""Exact substring deduplication using sharded suffix automata.

Matching every document against every shard's automaton would be quadratic, so two cheaper steps
generate candidate pairs first:

1. Identical windows have the same minimizer (Schleimer et al., 2003). Spans whose minimizers are
   unique are filtered out, and the remaining text is split into passages of bounded length.
2. The passage containing the first occurrence of a duplicate window is a reference passage, and
   later passages containing that window are its query passages ("visitors" in column and parameter
   names). An exact duplicate of a passage is paired only with the original.

Reference passages are partitioned into shards, each with its own suffix automaton, and query
passages are matched against them word by word. Hashes are used only for routing: a word is never
removed without an automaton match. The most frequently queried shards are broadcast. The full
reference text is too large to broadcast, so the remaining shards are co-partitioned with their
query passages and built inside the tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.llm.suffix_automaton import SuffixAutomaton
from larderlake.llm.support import (
    IDENTITY_COLUMNS,
    join_on_identity,
    sanitized_text,
    identity_columns,
    share,
    store,
    store_with_metrics,
    with_struct_fields,
)
from larderlake.llm.text import Words, iter_chunks, counts_to_offsets, find_true_runs
from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import release_materialized

PASSAGE_WINDOWS = 512

_POSITION_COLUMNS = (*IDENTITY_COLUMNS, "start")
_SPAN_SCHEMA = "doc_id long, _text_hash long, start long, end long"
_RESULT_SCHEMA = (
    "struct<kept_text: string, n_words: long, n_removed: long, "
    "removed_spans: array<struct<start: long, end: long>>>"
)
_ROWS_PER_BATCH = 256


def deduplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 20,
    shard_passages: int = 128,
    broadcast_shards: int = 2,
    visits_per_copy: int = 2048,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the original text. Text is split on
    ASCII whitespace and words are compared exactly. Adds ``kept_text``, ``n_words``, ``n_removed``
    and ``removed_spans``, the merged spans as word offsets with an exclusive end.

    Text with no duplicates is unchanged, and null text becomes an empty string. Duplicate rows are
    not matched against each other. Different texts with the same id are ordered deterministically.
    Rows with a null id cannot be ordered, so they are neither deduplicated nor used as references.

    Each shard holds about ``shard_passages`` passages of up to :data:`PASSAGE_WINDOWS` windows,
    which also bounds the size of the ``broadcast_shards``. To limit skew from heavily duplicated
    text, each non-broadcast reference passage gets one replica per ``visits_per_copy`` queries.
    """
    texts = docs.select(*identity_columns(), sanitized_text().alias("text")).dropna(
        subset="doc_id"
    )
    passages = _find_candidate_passages(texts, window)
    candidate_pairs = _pair_with_references(passages, window)
    spans = _find_duplicate_spans(
        passages,
        candidate_pairs,
        window,
        shard_passages,
        broadcast_shards,
        visits_per_copy,
    )
    spans_agg = F.collect_set(F.struct("start", "end")).alias("removed_spans")
    spans_by_doc = store(spans.groupBy(*IDENTITY_COLUMNS).agg(spans_agg))
    release_materialized(passages, candidate_pairs)
    result = F.arrow_udf(_remove_spans, _RESULT_SCHEMA)(
        sanitized_text(), "removed_spans"
    )
    return with_struct_fields(
        join_on_identity(docs, spans_by_doc),
        result,
        "kept_text",
        "n_words",
        "n_removed",
        "removed_spans",
    )


class ReferenceShard:
    """A suffix automaton over reference passages concatenated in corpus order."""

    def __init__(self, passages: Iterable[dict]) -> None:
        self._places = []
        self._offsets = [0]
        reference = []
        for passage in sorted(passages, key=itemgetter(*_POSITION_COLUMNS)):
            # An integer separator never equals a word, so matches cannot cross passage boundaries.
            reference += [*passage["text"].split(" "), len(self._places)]
            self._places.append(itemgetter(*_POSITION_COLUMNS)(passage))
            self._offsets.append(len(reference))
        self._automaton = SuffixAutomaton(reference)

    def repeats(
        self, passage: dict, window: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield identity, start and end for each maximal span of windows seen earlier in this shard."""
        *doc_key, start = position = itemgetter(*_POSITION_COLUMNS)(passage)
        first_ends = self._automaton.first_ends(passage["text"].split(" "), window)
        index = bisect_left(self._places, position)
        end_limits = self._offsets[index]
        if self._places[index : index + 1] == [position]:
            end_limits += np.arange(len(first_ends)) + window - 1
        for run_start, run_end in find_true_runs(
            (first_ends >= 0) & (first_ends < end_limits)
        ):
            yield *doc_key, start + run_start, start + run_end + window - 1


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages covering all windows with a non-unique minimizer, with ids in corpus order."""
    find_runs = partial(_minimizer_runs, window=window)
    schema = "minimizer long, doc_id long, start int, windows short"
    runs = store(texts.select("doc_id", "text").mapInArrow(find_runs, schema))
    duplicate_minimizers = store(
        runs.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    span = F.struct("start", (F.col("start") + F.col("windows")).alias("end"))
    candidates = skew_aware_join(
        runs, duplicate_minimizers, "minimizer", "semi"
    ).groupBy("doc_id")
    candidates = store(candidates.agg(F.collect_set(span).alias("suspect")))
    release_materialized(runs, duplicate_minimizers)
    extract_passages = partial(_extract_passages, window=window)
    schema = "doc_id long, _text_hash long, start long, text string"
    unsorted = store(
        skew_aware_join(texts, candidates, "doc_id").mapInArrow(
            extract_passages, schema
        )
    )
    passages = store(
        unsorted.orderBy(*_POSITION_COLUMNS).withColumn(
            "passage", F.monotonically_increasing_id()
        )
    )
    release_materialized(candidates, unsorted)
    return passages


def _pair_with_references(passages: DataFrame, window: int) -> DataFrame:
    """Pair each ``passage`` with a ``reference`` for each of its windows that occurs earlier.

    An exact duplicate shares all its windows with the original, so it skips the per-window lookup.
    A passage is paired with itself only if it contains the same window twice.
    """
    passage_hashes = passages.select("passage", F.unhex(F.md5("text")).alias("hash"))
    exact_duplicates = store(_with_first_occurrence(passage_hashes))
    originals = passages.join(exact_duplicates, "passage", "anti").select(
        "passage", "text"
    )
    hash_windows = partial(_hash_windows, window=window)
    window_hashes = originals.mapInArrow(
        hash_windows, "hash long, passage long, again boolean"
    )
    pairs = store(
        _with_first_occurrence(window_hashes, F.col("again"))
        .distinct()
        .union(exact_duplicates)
    )
    release_materialized(exact_duplicates)
    return pairs


def _with_first_occurrence(
    hashes: DataFrame, allow_self_match: Column | bool = False
) -> DataFrame:
    """Pair each ``passage`` that has a duplicate ``hash`` with its first occurrence, ``reference``."""
    duplicate_hashes = (
        hashes.groupBy("hash")
        .agg(F.min("passage").alias("reference"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    is_later = F.col("passage") > F.col("reference")
    pairs = skew_aware_join(hashes, duplicate_hashes, "hash").filter(
        is_later | allow_self_match
    )
    return pairs.select("passage", "reference")


def _hash_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash each window; ``again`` flags duplicates within a passage and may have false positives."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        starts = words.window_starts(window)
        hashes = words.window_hashes(window)[starts].view(np.int64)
        row_indices = words.owners[starts]
        # Dictionary codes are assigned in first-seen order, so duplicates never raise the running max.
        codes = pa.array(hashes + row_indices).dictionary_encode().indices.to_numpy()
        is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        passage_ids = chunk["passage"].take(row_indices)
        yield pa.record_batch(
            {"hash": hashes, "passage": passage_ids, "again": is_duplicate}
        )


def _find_duplicate_spans(
    passages: DataFrame,
    candidate_pairs: DataFrame,
    window: int,
    shard_passages: int,
    broadcast_shards: int,
    visits_per_copy: int,
) -> DataFrame:
    """Match each query passage against the shards containing its reference passages.

    Broadcast shards have negative ids.
    """
    query_counts = candidate_pairs.groupBy("reference").agg(
        F.count("*").alias("visitors")
    )
    sort_order = [F.desc("visitors"), "reference"]
    rank = F.row_number().over(Window.orderBy(*sort_order))
    hot_references = query_counts.orderBy(*sort_order).limit(
        broadcast_shards * shard_passages
    )
    hot_references = hot_references.select(
        "reference", (-F.ceil(rank / shard_passages)).alias("broadcast")
    )
    num_replicas = F.when(
        F.isnull("broadcast"), F.ceil(F.col("visitors") / visits_per_copy)
    ).otherwise(1)
    references, metrics = store_with_metrics(
        query_counts.join(F.broadcast(hot_references), "reference", "left").withColumn(
            "copies", num_replicas
        ),
        copies=F.sum("copies"),
    )
    num_shards = math.ceil((metrics["copies"] or 1) / shard_passages)
    shard = F.coalesce(
        "broadcast", F.pmod(F.xxhash64("reference", "copy"), F.lit(num_shards))
    )
    replicas = references.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    replicas = replicas.withColumn("passage", F.col("reference"))
    queries = skew_aware_join(candidate_pairs, references, "reference")
    queries = queries.withColumn("copy", F.pmod(F.xxhash64("passage"), "copies"))
    assignments = store(
        replicas.select("passage", shard.alias("shard"), F.lit(False).alias("visiting"))
        .union(queries.select("passage", shard, F.lit(True)))
        .distinct()
    )
    release_materialized(references)

    def select_passages(condition: str) -> DataFrame:
        return skew_aware_join(assignments.filter(condition), passages, "passage")

    hot_rows = (
        select_passages("shard < 0 AND NOT visiting")
        .toArrow()
        .sort_by("shard")
        .to_pylist()
    )
    hot_shards = {
        shard_id: ReferenceShard(group)
        for shard_id, group in groupby(hot_rows, itemgetter("shard"))
    }
    hot_shards_bc = share(passages.sparkSession, hot_shards)

    def match_broadcast_shards(rows: Iterable[dict]) -> Iterator[tuple]:
        for row in rows:
            yield from hot_shards_bc.value[row["shard"]].repeats(row, window)

    def match_shuffled_shards(rows: Iterable[dict]) -> Iterator[tuple]:
        for (_, is_query), group in groupby(rows, itemgetter("shard", "visiting")):
            if not is_query:
                current_shard = ReferenceShard(group)
                continue
            for row in group:
                yield from current_shard.repeats(row, window)

    shuffled = (
        select_passages("shard >= 0")
        .repartition("shard")
        .sortWithinPartitions("shard", "visiting")
    )
    return _map_to_spans(
        match_broadcast_shards, select_passages("shard < 0 AND visiting")
    ).union(_map_to_spans(match_shuffled_shards, shuffled))


def _map_to_spans(
    find_spans: Callable[[Iterable[dict]], Iterator[tuple]], df: DataFrame
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spans = find_spans(
            row for chunk in iter_chunks(batches) for row in chunk.to_pylist()
        )
        while span_batch := list(islice(spans, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(span_batch, np.int64).T),
                names=[*_POSITION_COLUMNS, "end"],
            )

    return df.mapInArrow(process_partition, _SPAN_SCHEMA)


def _minimizer_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share the same minimizer position."""
    ngram_size = max(window * 2 // 5, window - 63, 1)
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        ngram_hashes = words.window_hashes(ngram_size)
        starts = words.window_starts(window)
        min_indices = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[starts]
        run_starts = np.flatnonzero(np.diff(min_indices, prepend=-1))
        row_indices = words.owners[starts[run_starts]]
        yield pa.record_batch(
            {
                "minimizer": ngram_hashes[min_indices[run_starts]].view(np.int64),
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": (starts[run_starts] - words.offsets[row_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(run_starts, append=len(starts)).astype(np.int16),
            }
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, using width doubling."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while step := min(current_width, width - current_width):
        right_is_smaller = values[step:] < values[:-step]
        indices = indices[:-step] + right_is_smaller * (
            indices[step:] - indices[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return indices


def _merge_spans(spans: pa.StructArray, size: int) -> list[list[int]]:
    """Merge overlapping and adjacent spans, clipped to ``range(size)``."""
    starts, ends = (np.minimum(field.to_numpy(), size) for field in spans.flatten())
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return find_true_runs(counts_to_offsets(deltas)[1:] > 0)


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        buffer, byte_offsets = words.joined()
        row_indices, starts, texts = [], [], []
        for row_index, spans in enumerate(chunk["suspect"]):
            word_offsets = byte_offsets[words.offsets[row_index] :]
            for span_start, span_end in _merge_spans(
                spans.values, max(words.counts[row_index] - window + 1, 0)
            ):
                for start in range(span_start, span_end, PASSAGE_WINDOWS):
                    end = min(start + PASSAGE_WINDOWS, span_end) + window - 1
                    row_indices.append(row_index)
                    starts.append(start)
                    texts.append(buffer[word_offsets[start] : word_offsets[end] - 1])
        passages = chunk.select(IDENTITY_COLUMNS).take(
            pa.array(row_indices, pa.int64())
        )
        passages = passages.append_column("start", pa.array(starts, pa.int64()))
        yield passages.append_column("text", pa.array(texts, pa.string()))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from each text."""
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    count_fields = [("n_words", pa.int64()), ("n_removed", pa.int64())]
    result_type = pa.struct(
        [
            ("kept_text", pa.string()),
            *count_fields,
            ("removed_spans", pa.list_(span_type)),
        ]
    )

    def remove_from_text(text: bytes, text_spans: pa.ListScalar) -> tuple:
        n_words = len(text.split())
        if not text_spans.is_valid:
            return text, n_words, 0, []
        byte_values = np.frombuffer(b" " + text, np.uint8)
        is_whitespace = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
        word_offsets = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
        )
        removed_spans = [
            tuple(span) for span in _merge_spans(text_spans.values, n_words)
        ]
        bounds = [
            0,
            *(word_offsets[index] for span in removed_spans for index in span),
            len(text),
        ]
        kept_text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            kept_text,
            n_words,
            sum(end - start for start, end in removed_spans),
            removed_spans,
        )

    raw_texts = (text.as_buffer().to_pybytes() for text in texts)
    return pa.array(
        map(remove_from_text, raw_texts, spans), result_type, size=len(texts)
    )
