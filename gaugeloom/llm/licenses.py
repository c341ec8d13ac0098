"""Detect license text by compiling marked-up templates into a single word-level automaton.

The markup is based on SPDX license templates:

- `<<beginOptional>> ... <<endOptional>>` marks optional text and may be nested.
- `<<var;name="kind";match="Lesser|Library">>` matches any one of the listed phrases.
- `<<var;name="holder";words="20">>` matches any text up to the given number of words.

All other text is required and must match word for word. Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeloom.llm.frames import to_list_array, with_kernel_columns
from gaugeloom.llm.license_templates import TEMPLATES
from gaugeloom.llm.ragged import (
    offsets_from_parent_indices,
    offsets_from_sizes,
    distinct_pairs,
    gather_list_indices,
    run_starts,
)
from gaugeloom.llm.words import Words

_MARKUP = re.compile(r"(<<.*?>>)", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_WILDCARD_WORD = 0


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Annotate each document with the spans that match a (label, template) pair. Requires no shuffle.

    `licenses` lists (label, template, first_word, end_word), sorted by first word. Positions are 0-based and
    end-exclusive, and `template` is the index into `templates`. If optional text lets a template match in several
    ways, the longest match is returned. `n_words` counts all words and `n_license_words` those covered by any match.

    Null or empty text has no words or matches, and long text is not truncated. Rows are processed independently, so
    duplicates are preserved and empty input returns no rows. Existing columns with the same names are replaced.
    """
    automaton = TemplateAutomaton([markup for _, markup in templates])
    labels = [label for label, _ in templates]

    def scan(texts: pa.BinaryArray) -> dict:
        words = Words.split(texts)
        template_ids, starts, ends = automaton.matches(words)
        doc_indices = words.owners[starts]
        prev_max_ends = np.maximum.accumulate(np.concatenate([[0], ends]))[:-1]
        newly_covered = np.maximum(ends - np.maximum(starts, prev_max_ends), 0)
        matches = {
            "label": pa.array(labels, pa.string()).take(template_ids),
            "template": template_ids,
            "first_word": starts - words.bounds[doc_indices],
            "end_word": ends - words.bounds[doc_indices],
        }
        return {
            "n_words": words.counts,
            "n_license_words": np.bincount(
                doc_indices, newly_covered, len(texts)
            ).astype(np.int64),
            "licenses": to_list_array(
                offsets_from_parent_indices(doc_indices, len(texts)), matches
            ),
        }

    match_type = (
        "struct<label: string, template: int, first_word: bigint, end_word: bigint>"
    )
    return with_kernel_columns(
        docs,
        f"n_words bigint, n_license_words bigint, licenses array<{match_type}>",
        lambda: scan,
    )


class _Fragment(NamedTuple):
    """A template fragment: the states that can match its first and last word, and whether it can be skipped."""

    firsts: frozenset[int] = frozenset()
    lasts: frozenset[int] = frozenset()
    skippable: bool = True


class _TemplateCompiler:
    """Compile templates to an NFA using Glushkov's construction: one state per word and no epsilon transitions."""

    def __init__(self):
        self.symbols: list[int] = []
        self.follows: list[set[int]] = []

    def region(self, tokens: Iterator[str], nested: bool = False) -> _Fragment:
        result = _Fragment()
        for token in tokens:
            if token == "<<beginOptional>>":
                fragment = self.region(tokens, nested=True)._replace(skippable=True)
            elif token == "<<endOptional>>" and nested:
                return result
            elif token.startswith("<<var;"):
                fragment = self._variable(dict(_ATTRIBUTE.findall(token)))
            elif token.startswith("<<"):
                raise ValueError(f"unexpected markup {token}")
            else:
                fragment = self._wording(token)
            result = self._chain(result, fragment)
        if nested:
            raise ValueError("an optional region is never closed")
        return result

    def _variable(self, attributes: dict[str, str]) -> _Fragment:
        if "match" in attributes:
            first_sets, last_sets, skippable = zip(
                *map(self._wording, attributes["match"].split("|"))
            )
            return _Fragment(
                frozenset().union(*first_sets),
                frozenset().union(*last_sets),
                any(skippable),
            )
        if "words" not in attributes:
            raise ValueError("a replaceable region needs `match` or `words`")
        tail = _Fragment()
        for _ in range(int(attributes["words"])):
            tail = self._chain(self._state(_WILDCARD_WORD), tail)._replace(
                skippable=True
            )
        return tail

    def _wording(self, text: str) -> _Fragment:
        fragment = _Fragment()
        for symbol in Words.of([text]).hashes.tolist():
            fragment = self._chain(fragment, self._state(symbol))
        return fragment

    def _state(self, symbol: int) -> _Fragment:
        state_set = frozenset([len(self.symbols)])
        self.symbols.append(symbol)
        self.follows.append(set())
        return _Fragment(state_set, state_set, skippable=False)

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for state in head.lasts:
            self.follows[state] |= tail.firsts
        return _Fragment(
            head.firsts | tail.firsts if head.skippable else head.firsts,
            head.lasts | tail.lasts if tail.skippable else tail.lasts,
            head.skippable and tail.skippable,
        )


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that accepts the templates. Matches start and end on literal words."""

    def __init__(self, templates: Sequence[str]):
        compiler = _TemplateCompiler()
        fragments = [
            compiler.region(iter(_MARKUP.split(markup))) for markup in templates
        ]
        if any(fragment.skippable for fragment in fragments):
            raise ValueError("every template needs some mandatory wording")
        self.symbols = np.array(compiler.symbols, np.uint64)
        self.follows = np.array(
            [state for states in compiler.follows for state in sorted(states)], np.int64
        )
        self.follow_bounds = offsets_from_sizes(
            [len(states) for states in compiler.follows]
        )
        self.accepted_template = np.full(len(self.symbols), -1)
        for template_id, fragment in enumerate(fragments):
            self.accepted_template[self._fixed(fragment.lasts)] = template_id
        entry_states = self._fixed(
            state for fragment in fragments for state in fragment.firsts
        )
        self.entries = entry_states[np.argsort(self.symbols[entry_states])]
        entry_words, counts = np.unique(self.symbols[self.entries], return_counts=True)
        self.entry_words = pd.Index(entry_words)
        self.entry_bounds = offsets_from_sizes(counts)

    def _fixed(self, states) -> np.ndarray:
        return np.array(
            [state for state in states if self.symbols[state] != _WILDCARD_WORD],
            np.int64,
        )

    def matches(self, words: Words) -> np.ndarray:
        """Return a (3, n_matches) array of template indices, start positions and end positions, sorted by start."""
        spans = np.concatenate([np.zeros((3, 0), np.int64), *self._run(words)], axis=1)
        spans = spans[:, np.lexsort((-spans[2], spans[1], spans[0]))]
        spans = spans[:, run_starts(spans[0], spans[1])]
        spans = spans[:, np.lexsort((spans[1], spans[2], spans[0]))]
        spans = spans[:, run_starts(spans[0], spans[2])]
        return spans[:, np.lexsort((spans[0], spans[1]))]

    def _run(self, words: Words) -> Iterator[np.ndarray]:
        """Simulate the NFA from all candidate start positions in lockstep, yielding the matches after each word."""
        entry_indices = self.entry_words.get_indexer(words.hashes)
        starts = np.flatnonzero(entry_indices >= 0)
        parent_indices, flat_indices = gather_list_indices(
            self.entry_bounds, entry_indices[starts]
        )
        starts = starts[parent_indices]
        states = self.entries[flat_indices]
        n_read = 1
        while len(starts):
            accepted = self.accepted_template[states] >= 0
            yield np.stack(
                [
                    self.accepted_template[states[accepted]],
                    starts[accepted],
                    starts[accepted] + n_read,
                ]
            )
            has_next_word = starts + n_read < words.bounds[words.owners[starts] + 1]
            parent_indices, flat_indices = gather_list_indices(
                self.follow_bounds, states[has_next_word]
            )
            starts = starts[has_next_word][parent_indices]
            states = self.follows[flat_indices]
            matched = (self.symbols[states] == words.hashes[starts + n_read]) | (
                self.symbols[states] == _WILDCARD_WORD
            )
            starts, states = distinct_pairs(starts[matched], states[matched])
            n_read += 1
