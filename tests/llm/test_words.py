import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeloom.llm.words import ALPHANUMERIC, NOT_BLANK, Words
from tests.llm.support import alphanumeric_words, blank_separated_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "B",
        "b",
        "é",
        "É",
        "7",
        " ",
        "\n",
        ".",
        "_",
        "\0",
        "\x1c",
        "abcdefgh",
        "x" * 39,
    ]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), max_size=6)


@pytest.mark.parametrize(
    "alphabet, split",
    [(ALPHANUMERIC, alphanumeric_words), (NOT_BLANK, blank_separated_words)],
)
@settings(database=None, deadline=None)
@given(texts=TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(alphabet, split, texts):
    words = Words.split(
        pa.array([b"skipped", *(text.encode() for text in texts)], pa.binary())[1:],
        alphabet,
    )
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(database=None, deadline=None)
@given(
    texts=st.lists(st.text("ab ", max_size=30), min_size=2, max_size=4),
    width=st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    values, offsets = Words.of(texts).shingle_sets(width)
    hashed_sets = [set(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    ngram_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(str.split, texts)
    ]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in ngram_sets for b in ngram_sets
    ]
