"""Pre-tokenize texts into the pieces that byte-level BPE encodes separately."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from gaugeloom.llm.ragged import offsets_from_sizes
from gaugeloom.llm.words import divided

# The pre-tokenization pattern used with the public byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)


def pretokenize(
    texts: Sequence[str], pattern: str
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pattern's non-empty matches in all texts as UTF-8, and the offsets of each text's matches.

    SPLIT_PATTERN takes a vectorized path that compares adjacent character classes, avoiding per-piece Python overhead.
    """
    if pattern != SPLIT_PATTERN:
        pieces = [
            [match[0].encode() for match in regex.finditer(pattern, text) if match[0]]
            for text in texts
        ]
        return pa.array(pieces, pa.list_(pa.binary())).flatten(), offsets_from_sizes(
            list(map(len, pieces))
        )
    joined_text = "".join(texts)
    text_offsets = offsets_from_sizes(list(map(len, texts)))
    boundaries = _find_piece_boundaries(joined_text, text_offsets)
    encoded = joined_text.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(encoded + b"\0", np.uint8) >> 6 != 0b10)
    return divided(encoded, byte_offsets[boundaries]), np.searchsorted(
        boundaries, text_offsets
    )


def _find_piece_boundaries(joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
    """Return the character offsets in the joined text at which a piece starts or ends.

    A piece is a run of one character class. The last whitespace character before a word is split from its run, and
    prefixes the word if it is a space. An apostrophe that starts a piece is grouped with its contraction suffix.
    """
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    classes = _character_classes().take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    class_changes = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:-1]
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_split[:-2] |= class_changes & (classes[:-1] == _BLANK)
    starts, ends = (
        np.array(
            [match.span() for match in _CONTRACTION.finditer(joined_text)], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    is_contraction = (
        is_split[starts] & ~is_text_boundary[starts + 1] & ~is_text_boundary[ends - 1]
    )
    is_split[starts[is_contraction] + 1], is_split[ends[is_contraction]] = False, True
    return np.flatnonzero(is_split)


@cache
def _character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
