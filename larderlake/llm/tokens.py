"""Tokenize documents and split them into pieces that fit the training sequence length."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larderlake.llm.support import sanitized_text, share
from larderlake.llm.text import Words, iter_chunks, counts_to_offsets, ranges

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**21
_REMEMBERED_WORDS = 600_000

# A plain word is a run of Latin letters with optional trailing punctuation, excluding apostrophes.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = (
    f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{re.escape(_PUNCTUATION)}]*)$"
)


def tokenize(
    docs: DataFrame, tokenizer_file: str, *, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (token ids packed as little-endian uint32).

    Each text is encoded in full without special tokens and terminated with ``end_id``, so a null or
    empty text yields a single token. Every input row produces its own pieces, including duplicate
    rows and rows with a null id.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file whose contents are broadcast to executors.
    """
    encoder_bc = share(
        docs.sparkSession, TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, counts = encoder_bc.value.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(ID_TYPE)
            counts = counts + 1
            piece_counts = -(-counts // max_tokens)
            row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                counts[row_indices] - piece_indices * max_tokens, max_tokens
            )
            byte_offsets = (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class TextEncoder:
    """Encodes texts to the same token ids as the tokenizer defined by ``tokenizer_json``.

    If the tokenizer discards whitespace, words can be encoded independently. Each worker then
    caches token ids per word, which avoids most of the tokenization cost. Normalization dominates
    the rest, so the letters of a plain word are passed directly to the tokenizer's model. Each
    optimization is enabled only if it reproduces the tokenizer's output on a set of probe strings.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)
        self.by_word = _discards_white_space(tokenizer_json)
        self.spelling = (
            _build_letter_translation(_load(tokenizer_json)) if self.by_word else {}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._tokenizer is None:
            self._tokenizer = _load(self._definition)
        if not self.by_word:
            ids = [
                np.array(_ids(self._tokenizer, text), np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        words = Words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        counts = np.diff(ids.offsets.to_numpy()[words.offsets]).astype(np.int64)
        return ids.flatten().to_numpy(), counts

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        A plain word's letters and punctuation are cached separately so its variants share entries.
        """
        if not self.spelling:
            return self._remembered(words)
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(pc.ascii_lower(letters), words), punctuation.fill_null("")]
        )
        dict_encoded = parts.take(
            np.arange(len(parts)).reshape(2, -1).T.ravel()
        ).dictionary_encode()
        ids = self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.flatten())

    def _remembered(self, unique_words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            most_used = np.argsort(-self._uses, kind="stable")[
                : _REMEMBERED_WORDS * 3 // 4
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(misses)])
        self._uses = np.concatenate(
            [self._uses + (input_indices >= 0), np.ones(len(misses), np.int64)]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        tokenize_plain = self._tokenizer.model.tokenize
        translation = self.spelling

        def encode_word(word: str) -> list[int]:
            if not translation or word.strip(_LETTERS):
                return _ids(self._tokenizer, word)
            return [token.id for token in tokenize_plain(word.translate(translation))]

        return pa.array(
            map(encode_word, words.to_numpy(zero_copy_only=False)), self._ids.type
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its normalized, pre-tokenized form.

    Returns an empty table if per-letter translation is not enough to encode plain words correctly.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation = {
        ord(char): "".join(part for part, _ in pre_tokenize(normalize(char)))
        for char in _LETTERS
    }
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    probes = [
        _LETTERS + _PUNCTUATION,
        *_LETTERS,
        *(f"Word{suffix}" for suffix in (*_LETTERS, *_PUNCTUATION, *added)),
    ]
    for match in filter(None, map(re.compile(_PLAIN_WORD_PATTERN).match, probes)):
        letters = match["letters"].encode().lower().decode().translate(translation)
        ids = [token.id for token in tokenizer.model.tokenize(letters)]
        if ids + _ids(tokenizer, match["marks"]) != _ids(tokenizer, match[0]):
            return {}
    return translation


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _discards_white_space(tokenizer_json: str) -> bool:
    """Check whether sample words encode to the same ids individually and joined by whitespace."""
    if any(
        len(token["content"].split()) != 1
        for token in json.loads(tokenizer_json)["added_tokens"]
    ):
        return False
    tokenizer = _load(tokenizer_json)
    samples = ("Word", "é", "語", "42", "'s", "?!", "\u0301")
    words = [
        word for first in samples for second in samples for word in (first, second)
    ]
    encode = partial(_ids, tokenizer)
    expected_ids = list(chain.from_iterable(map(encode, words)))
    return all(
        encode(sep + sep.join(words) + sep) == expected_ids
        for sep in (*" \t\n\v\f\r", "  ", "\n\n")
    )
