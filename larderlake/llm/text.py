"""Words and characters of many texts at once, for use inside tasks.

Arrow batches are worked off in chunks, so a task's memory follows its longest text and not the
batch size of the session. Workers outlive their tasks, so after each batch Arrow is told to give
back the memory that it would otherwise keep for reuse.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from larderlake.llm.support import sanitized_text

CHUNK_BYTES = 2**19
CHUNK_ROWS = 2048
SPACE = ord(" ")


def iter_slices(sizes: np.ndarray, limit: int, rows: int = 2**31) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` sum to at most ``limit``; a larger item is one alone."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        fitting = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        )
        stop = min(max(fitting, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the ``text`` of each part has about ``limit`` bytes."""
    for batch in batches:
        for part in iter_slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[part]
        pa.default_memory_pool().release_unused()


def map_text_chunks(
    compute: Callable[[pa.Array], pa.Array], returns: str, rows: int = CHUNK_ROWS
) -> Column:
    """A column that ``compute`` derives from chunks of the ``text`` column."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = iter_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES, rows)
        computed = pa.concat_arrays([compute(texts[part]) for part in parts])
        pa.default_memory_pool().release_unused()
        return computed

    return F.arrow_udf(apply, returns)(sanitized_text())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of a row of runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...``, ``count`` numbers for each start, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_true_runs(marked: np.ndarray) -> list[list[int]]:
    """The start and exclusive end of each run of true values."""
    return (
        np.flatnonzero(np.diff(marked, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: unsigned numbers to ones that look independent and uniform."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words:
    """The runs of anything but ASCII white space in some texts, end to end.

    ``values`` holds the words and ``owners`` the number of each one's text. ``counts`` and
    ``offsets`` say how many words each text has, and where they start.
    """

    def __init__(self, texts: pa.Array) -> None:
        split = pc.ascii_split_whitespace(texts)
        real = pc.not_equal(split.flatten(), "")
        self.values = split.flatten().filter(real).cast(pa.string())
        self.owners = pc.list_parent_indices(split).filter(real).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.offsets = counts_to_offsets(self.counts)

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words as one line; words a up to b are ``line[starts[a] : starts[b] - 1]``."""
        line = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self.values)], self.values), " "
        )
        starts = counts_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        return line.cast(pa.binary())[0].as_py(), starts

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text start."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """A 64-bit hash of the ``width`` words from each word on, even across texts."""
        coded = self.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        words = words[coded.indices.to_numpy()]
        hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for shift in range(width):
            hashes *= 0x9E3779B97F4A7C15
            hashes += words[shift : shift + len(hashes)]
        return hashes


class NormalizedTexts:
    """Some texts in lower case, with one space for each run of characters that are not ``wanted``.

    ``points`` holds the code points of all texts, each of which starts and ends with a space, and
    ``offsets`` where each text starts. Combining marks always stay.
    """

    def __init__(
        self, texts: pa.Array, wanted: Callable[[str], bool] = str.isalnum
    ) -> None:
        padded = "".join(f" {text} " for text in texts.to_pylist())
        points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        seen = np.bincount(points)
        folding = np.full(len(seen), SPACE, np.uint32)
        for point in np.flatnonzero(seen).tolist():
            if wanted(chr(point)) or unicodedata.category(chr(point))[0] == "M":
                folding[point] = ord(chr(point).lower()[0])
        points = folding.take(points)
        self._padded_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        kept = points != SPACE
        kept[1:] |= points[:-1] != SPACE
        kept[self._padded_offsets[:-1]] = True
        self._origins = np.flatnonzero(kept)
        self.points = points.take(self._origins)
        self.offsets = np.searchsorted(self._origins, self._padded_offsets)

    def line(self) -> str:
        """All folded texts as one string."""
        return self.points.tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        """Each folded text, without its outer spaces."""
        line, offsets = self.line(), self.offsets.tolist()
        return [line[start + 1 : end - 1] for start, end in zip(offsets, offsets[1:])]

    def origin(self, text: int, position: int) -> int:
        """Where in its original text the folded character at ``position`` stood."""
        return int(self._origins[position] - self._padded_offsets[text] - 1)
