"""Vectorized tokenization of text batches into 64-bit word and shingle hashes, without a Python loop over all words."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gaugeloom.llm.ragged import (
    offsets_from_sizes,
    parent_indices_from_offsets,
    run_starts,
    segment_sum,
)

# Lookup tables of word bytes: ASCII letters, digits and all non-ASCII bytes; or anything except whitespace.
ALPHANUMERIC = bytes(code > 127 or chr(code).isalnum() for code in range(256))
NOT_BLANK = bytes(not bytes([code]).isspace() for code in range(256))
# Regular expression that matches the same words as NOT_BLANK.
BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 40


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_texts(texts: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    if len(texts) == 0:
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        bytes(memoryview(content or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def divided(content: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `content` at `offsets` into a binary array. Inverse of `concat_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The hashed words of a batch of texts, in order and with A-Z lowercased.

    `starts`, `ends` and `text_bounds` are byte offsets into the concatenated texts; `bounds` holds per-text word offsets.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.BinaryArray, alphabet: bytes = ALPHANUMERIC) -> Words:
        content, text_offsets = concat_texts(texts)
        in_word = np.frombuffer(b"\0" + content.translate(alphabet) + b"\0", bool)
        is_start = in_word[1:] > in_word[:-1]
        is_end = in_word[1:] < in_word[:-1]
        is_start[text_offsets], is_end[text_offsets] = (
            in_word[text_offsets + 1],
            in_word[text_offsets],
        )
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end)
        hashes = _hash_words(content.lower(), starts, ends - starts)
        return cls(
            hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    @classmethod
    def of(cls, texts: Iterable[str], alphabet: bytes = ALPHANUMERIC) -> Words:
        return cls.split(
            pa.array([text.encode() for text in texts], pa.binary()), alphabet
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return parent_indices_from_offsets(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's `width`-word shingle hashes and their offsets. A shorter text with words is one shingle."""
        padding = width - 1
        positions = np.arange(len(self.hashes)) + padding * self.owners
        padded = np.zeros(len(positions) + padding * (self.n_texts + 1), np.uint64)
        padded[positions] = self.hashes
        rolling_hashes = padded[: len(padded) - padding].copy()
        for shift in range(1, width):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = np.minimum(self.counts, np.maximum(self.counts - padding, 1))
        is_shingle_start = np.arange(len(positions)) < np.repeat(
            self.bounds[:-1] + shingle_counts, self.counts
        )
        return mix64(rolling_hashes[positions[is_shingle_start]]), offsets_from_sizes(
            shingle_counts
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their offsets."""
        return sort_and_deduplicate(*self.shingles(width))


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the values and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], offsets_from_sizes(segment_sum(is_first, offsets))


def _hash_words(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks. Very long words are rare and are hashed individually."""
    uint64_view = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk ^ (lengths.astype(np.uint64) * _GOLDEN_RATIO))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for word_idx in pending.tolist():
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            content[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes
