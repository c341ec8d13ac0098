"""Language-agnostic document features that measure character composition and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from gaugeloom.llm.ragged import parent_indices_from_offsets, segment_sum
from gaugeloom.llm.words import NOT_BLANK, Words, concat_texts

# ASCII byte classes. Unlisted ASCII bytes are "symbols", and non-ASCII bytes are "beyond_ascii".
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t\r",
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]-",
    "dividers": "|/\\",
}
_CLASS_NAMES = (*_BYTE_CLASSES, "symbols", "beyond_ascii")
_REPEAT_NGRAM_SIZES = (2, 5)
_LONG_WORD_BYTES = 20

FEATURE_NAMES = (
    *(f"share_of_{name}" for name in _CLASS_NAMES),
    *(f"share_of_repeated_{ngram_size}_grams" for ngram_size in _REPEAT_NGRAM_SIZES),
    "share_of_doubled_words",
    "share_of_long_words",
    "shortness",
)


def _classify_byte(code: int) -> int:
    matching_classes = (
        class_id
        for class_id, chars in enumerate(_BYTE_CLASSES.values())
        if chr(code) in chars
    )
    return next(matching_classes, len(_BYTE_CLASSES) + (code > 127))


_CLASS_OF_BYTE = bytes(map(_classify_byte, range(256)))


def extract_text_features(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row of FEATURE_NAMES ratios per text, square-root transformed to give small ratios more weight."""
    content, text_offsets = concat_texts(texts)
    bin_indices = parent_indices_from_offsets(text_offsets) * len(
        _CLASS_NAMES
    ) + np.frombuffer(content.translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CLASS_NAMES)
    ).reshape(len(texts), -1)
    ratios = [class_counts / np.maximum(np.diff(text_offsets), 1)[:, None]]

    words = Words.split(texts, NOT_BLANK)
    for ngram_size in _REPEAT_NGRAM_SIZES:
        n_distinct = np.diff(words.shingle_sets(ngram_size)[1])
        ratios.append(
            1 - np.maximum(n_distinct, 1) / np.maximum(words.counts - ngram_size + 1, 1)
        )
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    for mask in (repeats_previous, words.ends - words.starts > _LONG_WORD_BYTES):
        ratios.append(segment_sum(mask, words.bounds) / np.maximum(words.counts, 1))
    ratios.append(1 / (1 + words.counts))
    return np.sqrt(np.column_stack(ratios))
