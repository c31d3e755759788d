"""Benchmark decontamination using approximate substring matching.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match
contains at least one piece exactly. Documents are scanned for all pieces at once with Aho-Corasick,
and only the window around each hit is verified, using the bit-parallel edit distance of Myers
(1999).

Short pieces produce many false positives, so verification has two stages (Navarro and Baeza-Yates,
1999). By the same principle, some section of j adjacent pieces has fewer than j edits. A section
fits in one machine word, so the first stage can be vectorized across the hits in a chunk.
"""

from __future__ import annotations

import logging
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderlake.llm.support import (
    IDENTITY_COLUMNS,
    join_on_identity,
    sanitized_text,
    identity_columns,
    share,
    store,
)
from larderlake.llm.text import (
    NormalizedTexts,
    counts_to_offsets,
    map_text_chunks,
    ranges,
    iter_slices,
)
from larderlake.operators.joins import union_all

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, distance: long>>"
_PIECES_PER_SECTION = 3
_WORD_BITS = 64
_CHARACTER_CLASSES = 61
_HITS_PER_BATCH = 2**15
_MIN_ITEM_WIDTH = 10
_UNSPACED_SCRIPTS = tuple(
    "CJK IDEOGRAPHIC HIRAGANA KATAKANA THAI LAO KHMER MYANMAR".split()
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    min_chars: int = 20,
    chars_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add a ``matches`` column listing the ``benchmark`` items whose ``text`` is in each document.

    Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to a
    single space. An item of normalized length m matches within ``floor(error_rate * m)`` edits.
    Each item is listed once, sorted by ``item_id``, with its minimum edit ``distance`` and the
    ``start`` and ``end`` of the first match at that distance, as code point offsets into the
    original text.

    To avoid false positives, items shorter than ``min_chars`` must match exactly and on word
    boundaries. A short item is skipped, with a warning, only if it is too trivial to identify a
    test: null, a single word, or under ten characters (East Asian wide characters count as two).

    Null and empty documents have no matches. Items are broadcast in batches of about
    ``chars_per_pass`` characters. A benchmark that fits in one batch needs no shuffle of the
    documents; a larger one requires multiple scans and a join.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    num_passes = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / chars_per_pass
    )

    def broadcast_index(pass_id: int) -> Broadcast:
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_id
        )
        return share(
            docs.sparkSession, PieceIndex(pass_items.toArrow(), error_rate, min_chars)
        )

    if num_passes == 1:
        return docs.withColumn("matches", _matches(broadcast_index(0)))
    match_dfs = []
    for index in map(broadcast_index, range(num_passes)):
        match_dfs.append(
            store(
                docs.select(
                    *identity_columns(), F.explode(_matches(index)).alias("match")
                )
            )
        )
        index.destroy()
    matches = (
        union_all(match_dfs)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_set("match").alias("matches"))
    )
    sorted_matches = F.array_sort(
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    )
    return join_on_identity(docs, matches).withColumn("matches", sorted_matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_items`, leaving the other rows unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    annotated_df = find_benchmark_items(wrapped_df, benchmark, **options)
    return annotated_df.filter(F.size("matches") == 0).select("row.*")


def _matches(index: Broadcast) -> Column:
    return F.array_sort(
        map_text_chunks(lambda texts: index.value.search(texts), _MATCHES_SCHEMA)
    )


def myers_distances(
    match_masks: Iterable, pattern_length, anchored: bool = False
) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask per text character, marking where that character occurs in the
    pattern. Masks are Python integers for a single pattern of any length, or ``uint64`` arrays for
    a batch of short patterns. If ``anchored``, the substring must be a prefix of the text.
    """
    high_bit = pattern_length - 1
    mask = ((1 << high_bit) - 1) << 1 | 1
    v_pos, v_neg, distance = mask, 0, pattern_length
    for eq in match_masks:
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        h_pos = h_pos << 1 | int(anchored)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
        yield distance


def best_match(pattern: str, text: str, max_edits: int) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the first best match, or None if over ``max_edits``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    forward_distances = _edit_distances(pattern, text, anchored=False)
    distance = min(forward_distances, default=len(pattern))
    if distance > max_edits:
        return None
    end = forward_distances.index(distance) + 1
    window = text[max(end - len(pattern) - distance, 0) : end]
    reverse_distances = _edit_distances(pattern[::-1], window[::-1], anchored=True)
    return distance, end - reverse_distances.index(distance) - 1, end


def _edit_distances(pattern: str, text: str, anchored: bool) -> list[int]:
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    return list(
        myers_distances(map(char_masks.__getitem__, text), len(pattern), anchored)
    )


class PieceIndex:
    """Inverted index from pieces of benchmark items to their positions within those items."""

    def __init__(self, items: pa.Table, error_rate: float, min_chars: int) -> None:
        normalized = zip(
            items["item_id"].to_pylist(),
            NormalizedTexts(items["text"].combine_chunks()).texts(),
        )
        unique_items = dict.fromkeys(normalized)
        min_length = max(min_chars, 1)
        self.items = [item for item in unique_items if len(item[1]) >= min_length]
        self.short_items = ShortItemMatcher(
            [item for item in unique_items if len(item[1]) < min_length]
        )
        self.budgets = [int(error_rate * len(text)) for _, text in self.items]
        postings, sections = defaultdict(list), []
        for item_idx, ((_, text), max_edits) in enumerate(
            zip(self.items, self.budgets)
        ):
            bounds = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
            for first_piece in range(0, max_edits + 1, _PIECES_PER_SECTION):
                section_bounds = bounds[
                    first_piece : first_piece + _PIECES_PER_SECTION + 1
                ]
                for start, end in zip(section_bounds, section_bounds[1:]):
                    postings[text[start:end]].append(
                        (item_idx, len(sections), end, end - section_bounds[0])
                    )
                sections.append(
                    (
                        text[section_bounds[0] : section_bounds[-1]][:_WORD_BITS],
                        len(section_bounds) - 2,
                    )
                )

        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.pieces.add_word(piece, piece_id)
        self.pieces.make_automaton()
        self.use_counts = np.array(
            [len(entries) for entries in postings.values()], np.int64
        )
        self.use_offsets = counts_to_offsets(self.use_counts)
        self.uses = np.array(list(chain.from_iterable(postings.values())), np.int64)

        # Merging characters into classes can only lower a distance, so it adds no false negatives.
        self.section_lengths = np.array([len(text) for text, _ in sections], np.uint64)
        self.section_budgets = np.array(
            [max_edits for _, max_edits in sections], np.uint64
        )
        self.section_places = np.zeros((len(sections), _CHARACTER_CLASSES), np.uint64)
        for class_masks, (text, _) in zip(self.section_places, sections):
            for position, char in enumerate(text):
                class_masks[ord(char) % _CHARACTER_CLASSES] |= 1 << position

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark matches for each text."""
        normalized = NormalizedTexts(texts)
        joined_text = normalized.line()
        candidates = defaultdict(set)
        for hit_end, item_idx, item_start in self._promising_hits(
            joined_text, normalized.points
        ):
            text_idx = int(np.searchsorted(normalized.offsets, hit_end)) - 1
            candidates[text_idx, item_idx].add(item_start)

        best_matches = self.short_items.search(joined_text, normalized.offsets)
        for (text_idx, item_idx), starts in candidates.items():
            (item_id, pattern), max_edits = self.items[item_idx], self.budgets[item_idx]
            text_start = normalized.offsets[text_idx] + 1
            text_end = normalized.offsets[text_idx + 1] - 1
            matches = []
            for start, end in _merge_windows(
                starts, max_edits, len(pattern) + max_edits
            ):
                start = max(start, text_start)
                if match := best_match(
                    pattern, joined_text[start : min(end, text_end)], max_edits
                ):
                    matches.append((match[0], start + match[1], start + match[2]))
            if matches:
                best_matches.append((text_idx, item_id, *min(matches)))

        results = [[] for _ in range(len(texts))]
        for text_idx, item_id, distance, start, end in best_matches:
            span = (
                normalized.origin(text_idx, start),
                normalized.origin(text_idx, end - 1) + 1,
            )
            results[text_idx].append((item_id, *span, distance))
        fields = [
            (name, pa.int64()) for name in ("item_id", "start", "end", "distance")
        ]
        return pa.array(results, pa.list_(pa.struct(fields)))

    def _promising_hits(
        self, joined_text: str, code_points: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield [hit end, item index, item start] for hits whose section is within its edit limit."""
        if not self.items:
            return
        char_classes = (code_points % _CHARACTER_CLASSES).astype(np.uint8)
        hit_stream = chain.from_iterable(self.pieces.iter(joined_text))
        while (
            hits := np.fromiter(islice(hit_stream, 2 * _HITS_PER_BATCH), np.int64)
        ).size:
            last_positions, piece_ids = hits.reshape(-1, 2).T
            for batch in iter_slices(self.use_counts[piece_ids], _HITS_PER_BATCH):
                counts = self.use_counts[piece_ids[batch]]
                postings = self.uses[ranges(self.use_offsets[piece_ids[batch]], counts)]
                item_indices, section_ids, end_in_item, end_in_section = postings.T
                ends = np.repeat(last_positions[batch] + 1, counts)
                is_candidate = self._sections_match(
                    char_classes, section_ids, ends - end_in_section
                )
                yield from np.column_stack([ends, item_indices, ends - end_in_item])[
                    is_candidate
                ].tolist()

    def _sections_match(
        self, char_classes: np.ndarray, section_ids: np.ndarray, starts: np.ndarray
    ):
        padding = _PIECES_PER_SECTION - 1
        lengths = self.section_lengths[section_ids]
        row_offsets = section_ids * _CHARACTER_CLASSES
        match_masks = (
            self.section_places.take(
                row_offsets + char_classes.take(starts + shift, mode="clip")
            )
            for shift in range(-padding, int(lengths.max()) + padding)
        )
        min_distances = lengths
        for distances in myers_distances(match_masks, lengths):
            min_distances = np.minimum(min_distances, distances)
        return min_distances <= self.section_budgets[section_ids]


class ShortItemMatcher:
    """Matches short normalized items exactly and on word boundaries."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        nontrivial_items = [item for item in items if not _is_trivial(item[1])]
        if num_skipped := len(items) - len(nontrivial_items):
            log.warning(
                "skipping %d benchmark items too trivial to identify a test",
                num_skipped,
            )
        self.ids = defaultdict(list)
        self.texts = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for item_id, text in nontrivial_items:
            self.ids[text].append(item_id)
            self.texts.add_word(text)
        self.texts.make_automaton()

    def search(self, joined_text: str, offsets: np.ndarray) -> list[tuple]:
        """Return (text index, item id, distance, start, end) for each item's first match per text."""
        if not self.ids:
            return []
        first_spans = {}
        for last, length in self.texts.iter(joined_text):
            start, end = last + 1 - length, last + 1
            if _is_word_boundary(
                joined_text[start - 1], joined_text[start]
            ) and _is_word_boundary(joined_text[last], joined_text[end]):
                text_idx = int(np.searchsorted(offsets, end)) - 1
                first_spans.setdefault((text_idx, joined_text[start:end]), (start, end))
        return [
            (text_idx, item_id, 0, *span)
            for (text_idx, item_text), span in first_spans.items()
            for item_id in self.ids[item_text]
        ]


def _is_trivial(text: str) -> bool:
    width = sum(1 + (unicodedata.east_asian_width(char) == "W") for char in text)
    return width < _MIN_ITEM_WIDTH or not any(
        _is_word_boundary(*pair) for pair in pairwise(text)
    )


def _is_word_boundary(*pair: str) -> bool:
    """Return whether either character is a space or belongs to a script written without spaces."""
    names = (unicodedata.name(char, "") for char in pair)
    return " " in pair or any(name.startswith(_UNSPACED_SCRIPTS) for name in names)


def _merge_windows(positions: set[int], before: int, after: int) -> list[list[int]]:
    """Merge overlapping windows around ``positions`` so that no text is scanned twice."""
    windows: list[list[int]] = []
    for position in sorted(positions):
        if windows and position - before <= windows[-1][1]:
            windows[-1][1] = position + after
        else:
            windows.append([position - before, position + after])
    return windows
