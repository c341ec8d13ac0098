"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each prefix of a pre-tokenized piece therefore has one valid last token: the one that ends there and is compatible
with the last token of the preceding prefix. Backtracking through a table of last tokens gives the encoding. Appending
bytes never changes existing entries, and an edit leaves all entries before it valid.
"""

from __future__ import annotations

import base64
import math
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, transform

from gaugeloom.llm.frames import to_list_array, decode_strings, with_kernel_columns
from gaugeloom.llm.pieces import SPLIT_PATTERN, pretokenize
from gaugeloom.llm.ragged import offsets_from_sizes, gather_list_indices, segment_sum
from gaugeloom.llm.words import divided, concat_texts

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_MEMO_ENTRIES = 400_000
_CACHE_SLOTS = 1_000_003
_NO_TOKEN = -1
_TRIE_ROOT = -1
# Below this many unfinished pieces, a scalar loop is faster than the vectorized path.
_SMALL_BATCH_PIECES = 100


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([code]) not in self.ranks for code in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one Base64 token and its rank per line. Only the driver opens the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def tokens(self) -> pa.BinaryArray:
        """Return the tokens indexed by id, with nulls for unused ids and one trailing null sentinel."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each text and add `token_ids` and `n_tokens`, without a shuffle.

    The ids are an array or, with `packed`, a binary of little-endian unsigned 32-bit integers, the format that
    training data loaders memory-map. Special tokens are treated as ordinary text.

    Null or empty texts have no tokens. Runtime is linear in text length, even within a single piece. Rows are encoded
    independently, so duplicates are preserved and empty input returns no rows. Existing columns with the output
    names are replaced.
    """

    def encode_batch(encoder: Encoder, texts: pa.BinaryArray) -> dict:
        ids, offsets = encoder.encode(decode_strings(texts))
        token_ids = (
            divided(
                ids.astype(_TOKEN_ID_DTYPE).tobytes(),
                offsets * _TOKEN_ID_DTYPE.itemsize,
            )
            if packed
            else to_list_array(offsets, ids)
        )
        return {"token_ids": token_ids, "n_tokens": np.diff(offsets)}

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return with_kernel_columns(
        docs, schema, lambda: partial(encode_batch, Encoder(vocabulary))
    )


def encode_revisions(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `revisions`, the token ids after each of a text's `edits` (start, end, replacement), without a shuffle.

    The full text is encoded once, then only the pieces around each edit are re-encoded. Positions are end-exclusive
    code point offsets into the text after all earlier edits, clamped to its bounds. A null start defaults to the end
    of the text (append); a null end defaults to the edit's start (insert).

    A null text or replacement is treated as empty, a null edit is a no-op, and a row without edits has no revisions.
    Duplicate rows are preserved, empty input returns no rows, and an existing `revisions` column is replaced.
    """

    def apply_edits(encoded: EncodedText, edits: list[dict]) -> Iterator[list[int]]:
        for edit in edits:
            size = len(encoded.text)
            start = size if edit["start"] is None else min(max(edit["start"], 0), size)
            encoded.replace(
                start,
                min(max(edit["end"] or 0, start), size),
                edit["replacement"] or "",
            )
            yield encoded.ids

    def encode_batch(
        encoder: Encoder, texts: pa.BinaryArray, edit_lists: pa.ListArray
    ) -> dict:
        pairs = zip(decode_strings(texts), edit_lists.to_pylist())
        return {
            "revisions": [
                list(apply_edits(EncodedText(encoder, text), edits or []))
                for text, edits in pairs
            ]
        }

    edit_fields = ("start", "end", "replacement")
    edit_lists = transform(
        "edits", lambda edit: struct(*(edit[name].alias(name) for name in edit_fields))
    )
    schema = "revisions array<array<int>>"
    return with_kernel_columns(
        docs,
        schema,
        lambda: partial(encode_batch, Encoder(vocabulary)),
        "text",
        edit_lists,
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, in either format produced by `encode_texts`, into a binary `decoded` column.

    Null or empty `token_ids` decode to empty bytes. A row containing a null, unknown or truncated packed id decodes to
    null. Duplicate rows are preserved, empty input returns no rows, and an existing `decoded` column is replaced.
    """
    tokens = vocabulary.tokens()

    def decode_batch(
        packed: pa.BinaryArray, id_lists: pa.ListArray | None = None
    ) -> dict:
        if id_lists is None:
            content, offsets = concat_texts(packed)
            ids = np.frombuffer(content, _TOKEN_ID_DTYPE)
            offsets = offsets // _TOKEN_ID_DTYPE.itemsize
        else:
            ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy().astype(np.uint64)
            offsets = offsets_from_sizes(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
        token_bytes = tokens.take(np.minimum(ids, len(tokens) - 1))
        return {"decoded": pc.binary_join(to_list_array(offsets, token_bytes), b"")}

    if dict(encoded_df.dtypes)["token_ids"] == "binary":
        aligned_ids = expr(
            f"if(length(token_ids) % {_TOKEN_ID_DTYPE.itemsize} > 0, X'FFFFFFFF', token_ids)"
        )
        return with_kernel_columns(
            encoded_df, "decoded binary", lambda: decode_batch, aligned_ids
        )
    return with_kernel_columns(
        encoded_df, "decoded binary", lambda: decode_batch, lit(None), "token_ids"
    )


class _MemoCache(dict):
    """A memoization cache that is cleared completely when it reaches its size limit."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_MEMO_ENTRIES:
            self.clear()
        return self.setdefault(key, self.compute(key))


class Encoder:
    """A BPE encoder that fills last-token tables by trying each prefix's suffixes, shortest first, until one is valid.

    The caches hold no reference back to the encoder, so they are freed as soon as a task ends.
    """

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        tokens = vocabulary.tokens()
        self.pattern = vocabulary.pattern
        self._ranks = ranks
        self._tokens = tokens
        self._n_ids = len(tokens)
        self._lengths = pc.binary_length(tokens).fill_null(0).to_numpy()
        histories = _MemoCache(lambda rank: _merge_history(ranks, tokens[rank].as_py()))
        # A token pair is packed into a single integer: left * n_ids + right.
        self._may_follow = _MemoCache(
            lambda pair: _is_compatible_pair(
                ranks, histories, divmod(pair, len(tokens))
            )
        )
        self._cache = np.full(_CACHE_SLOTS, np.iinfo(np.int64).min)
        # Build a trie of reversed tokens. Each node is keyed by its parent's id and the byte that it adds.
        suffixes = dict.fromkeys(
            token[start:] for token in ranks for start in range(len(token))
        )
        node_ids = {suffix: node_id for node_id, suffix in enumerate(suffixes)} | {
            b"": _TRIE_ROOT
        }
        self._trie = pd.Index(
            [node_ids[suffix[1:]] * 256 + suffix[0] for suffix in suffixes]
        )
        self._token_at_node = np.array(
            [ranks.get(suffix, _NO_TOKEN) for suffix in suffixes]
        )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Pieces are deduplicated before encoding."""
        pieces, text_offsets = pretokenize(texts, self.pattern)
        distinct = pieces.dictionary_encode()
        table, offsets = self._tables(distinct.dictionary)
        is_token_end = np.zeros(len(table), bool)
        starts = offsets[:-1]
        pos = offsets[1:] - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._lengths[table[pos]]
            starts, pos = starts[pos >= starts], pos[pos >= starts]
        piece_idx, token_idx = gather_list_indices(
            offsets_from_sizes(segment_sum(is_token_end, offsets)),
            distinct.indices.to_numpy(),
        )
        return table[is_token_end][token_idx], np.searchsorted(piece_idx, text_offsets)

    def ids_of(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        """Encode a piece. `last_tokens` is the table for a prefix of the piece and is completed in place.

        A piece found in the vocabulary is encoded as that single token, even if no merge sequence produces it.
        """
        if piece in self._ranks:
            return [self._ranks[piece]]
        self._complete(piece, last_tokens)
        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end - 1])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def _complete(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in reversed(range(end)):
                prev_token = last_tokens[start - 1] if start else _NO_TOKEN
                token = self._ranks.get(piece[start:end])
                if (
                    token is not None
                    and self._may_follow[prev_token * self._n_ids + token]
                ):
                    last_tokens.append(token)
                    break
        return last_tokens

    def _tables(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated last-token tables and their offsets. Each byte step is vectorized across pieces."""
        content, offsets = concat_texts(pieces)
        table = np.zeros(len(content), np.int64)
        table[offsets[1:] - 1] = vocab_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        starts = offsets[:-1][vocab_ids == _NO_TOKEN]
        ends = offsets[1:][vocab_ids == _NO_TOKEN]
        prefix_len = 0
        while len(starts) >= _SMALL_BATCH_PIECES:
            self._extend(
                table, np.frombuffer(content, np.uint8), starts + prefix_len, prefix_len
            )
            prefix_len += 1
            starts, ends = (
                starts[starts + prefix_len < ends],
                ends[starts + prefix_len < ends],
            )
        for start, end in zip(starts, ends):
            table[start:end] = self._complete(
                content[start:end], table[start : start + prefix_len].tolist()
            )
        return table, offsets

    def _extend(
        self, table: np.ndarray, content: np.ndarray, pos: np.ndarray, prefix_len: int
    ) -> None:
        """Fill the table at positions `pos`, each of which follows `prefix_len` filled entries in its piece."""
        nodes, length = np.full(len(pos), _TRIE_ROOT), 0
        while len(pos):
            nodes = self._trie.get_indexer(nodes * 256 + content[pos - length])
            length += 1
            table[pos] = tokens = self._token_at_node[nodes]
            prev_tokens = table[pos - length] if length <= prefix_len else _NO_TOKEN
            is_token = tokens != _NO_TOKEN
            is_pending = ~is_token
            is_pending[is_token] = ~self._are_valid(
                (prev_tokens * self._n_ids + tokens)[is_token]
            )
            pos = pos.compress(is_pending)
            nodes = nodes.compress(is_pending)

    def _are_valid(self, pairs: np.ndarray) -> np.ndarray:
        """Evaluate `_may_follow` for a batch of pairs, using a direct-mapped cache that stores 2 * pair + is_valid."""
        slots = pairs % _CACHE_SLOTS
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        entries[misses] = [
            2 * pair + self._may_follow[pair] for pair in pairs[misses].tolist()
        ]
        self._cache[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)


def _merge_history(
    ranks: Mapping[bytes, int], token: bytes
) -> list[tuple[float, bytes, bytes]] | None:
    """Return a token's merge steps, each with the next merge's rank and the first and last parts before that merge.

    Return None if merging the token's bytes does not produce the token.
    """
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    steps = []
    while len(parts) > 1:
        merge_ranks = [
            ranks.get(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        if min(merge_ranks) == math.inf:
            return None
        steps.append((min(merge_ranks), parts[0], parts[-1]))
        pos = merge_ranks.index(min(merge_ranks))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [*steps, (math.inf, token, token)]


def _is_compatible_pair(
    ranks: Mapping[bytes, int],
    histories: Mapping[int, list | None],
    pair: tuple[int, int],
) -> bool:
    """Return whether both tokens' merges, replayed in rank order, finish before any merge across their boundary."""
    right = histories[pair[1]]
    if right is None or pair[0] == _NO_TOKEN:
        return right is not None
    left = histories[pair[0]]
    left_step = 0
    right_step = 0
    while True:
        (left_rank, _, left_edge), (right_rank, right_edge, _) = (
            left[left_step],
            right[right_step],
        )
        boundary_rank = ranks.get(left_edge + right_edge, math.inf)
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if left_rank == right_rank == math.inf:
            return True
        if left_rank <= right_rank:
            left_step += 1
        else:
            right_step += 1


class EncodedText:
    """An editable text with an exact, incrementally updated encoding. Only the pieces around an edit are re-encoded.

    The split pattern must not use lookbehind, or look ahead beyond the next two pieces.
    """

    _PIECES_OF_LOOKAHEAD = 2

    def __init__(self, encoder: Encoder, text: str = ""):
        self._encoder, self.text = encoder, ""
        self._starts: list[int] = []
        self._pieces: list[tuple[bytes, list[int], list[int]]] = []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [token for _, _, ids in self._pieces for token in ids]

    def append(self, suffix: str) -> None:
        self.replace(len(self.text), len(self.text), suffix)

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace `text[start:end]` with `replacement` and update the encoding."""
        self.text = self.text[:start] + replacement + self.text[end:]
        shift = len(replacement) - (end - start)
        first_idx = max(
            bisect_right(self._starts, start) - 1 - self._PIECES_OF_LOOKAHEAD, 0
        )
        starts, pieces, resume_idx = [], [], len(self._starts)
        for match in regex.finditer(
            self._encoder.pattern,
            self.text,
            pos=self._starts[first_idx] if first_idx else 0,
        ):
            is_after_edit = match.start() >= end + shift
            old_idx = self._piece_at(
                match.start() - shift if is_after_edit else match.start()
            )
            if is_after_edit and old_idx is not None:
                resume_idx = old_idx
                break
            content = match[0].encode()
            old_content, old_table, _ = (
                (b"", [], []) if old_idx is None else self._pieces[old_idx]
            )
            table = old_table[: len(os.path.commonprefix([content, old_content]))]
            starts.append(match.start())
            pieces.append((content, table, self._encoder.ids_of(content, table)))
        self._starts[first_idx:] = starts + [
            old_start + shift for old_start in self._starts[resume_idx:]
        ]
        self._pieces[first_idx:resume_idx] = pieces

    def _piece_at(self, start: int) -> int | None:
        idx = bisect_left(self._starts, start)
        return idx if self._starts[idx : idx + 1] == [start] else None
