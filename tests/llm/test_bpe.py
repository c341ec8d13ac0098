import hashlib
import struct
from functools import cache
from itertools import pairwise, product

import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeloom.llm import queries
from gaugeloom.llm.bpe import (
    EncodedText,
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_revisions,
    encode_texts,
)
from gaugeloom.llm.pieces import SPLIT_PATTERN, pretokenize
from gaugeloom.llm.tables import load_multilingual_vocabulary
from tests.llm.support import collect_by_key, documents
from tests.support import rows

TEXT_FRAGMENTS = [
    "the",
    "a",
    " ",
    "  ",
    "\n",
    "'",
    "l",
    "s",
    "re",
    "ción",
    "ß",
    "日本",
    "🙂",
    "12",
    *"!\x1c\x85\xa0\0",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@cache
def both_encoders():
    vocabulary = load_multilingual_vocabulary()
    return Encoder(vocabulary), build_tiktoken_encoding(vocabulary).encode_ordinary


def packed(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def split_by_bounds(values, bounds):
    return [values[start:end].tolist() for start, end in pairwise(bounds)]


def test_pretokenize_matches_regex_on_all_short_texts():
    texts = [
        "".join(characters)
        for size in range(6)
        for characters in product("'sre1! \né", repeat=size)
    ]
    expected = [
        [piece.encode() for piece in pieces]
        for pieces in map(regex.compile(SPLIT_PATTERN).findall, texts)
    ]
    assert split_by_bounds(*pretokenize(texts, SPLIT_PATTERN)) == expected


def test_pretokenize_with_custom_pattern_returns_full_non_empty_matches():
    assert split_by_bounds(*pretokenize(["abab c ab", "", "c"], "(ab)*")) == [
        [b"abab", b"ab"],
        [],
        [],
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        TEXTS | st.text(st.characters(exclude_categories=["Cn", "Cs"])), min_size=1
    )
)
def test_encoding_matches_tiktoken(texts):
    encoder, reference_encode = both_encoders()
    assert split_by_bounds(*encoder.encode(texts)) == list(map(reference_encode, texts))


@settings(database=None, deadline=None, max_examples=200)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    text=st.text("ab", max_size=25),
)
def test_encoding_supports_ranks_out_of_merge_order(tokens, text):
    all_tokens = [bytes([code]) for code in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = Vocabulary(
        {token: rank for rank, token in enumerate(all_tokens)}, pattern=".+"
    )
    encoder = Encoder(vocabulary)
    reference_encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for texts in ([text], [text, *map("".join, product("ab", repeat=7)), *tokens]):
        assert split_by_bounds(*encoder.encode(texts)) == list(
            map(reference_encode, texts)
        )


@settings(database=None, deadline=None, max_examples=300)
@given(
    text=TEXTS,
    edits=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 6), TEXTS), max_size=4),
)
def test_incremental_encoding_matches_tiktoken_after_appends_and_edits(text, edits):
    encoder, reference_encode = both_encoders()
    encoded = EncodedText(encoder, text)
    for start, length, replacement in edits:
        start, end = min(start, len(text)), min(start + length, len(text))
        encoded.replace(start, end, replacement)
        text = text[:start] + replacement + text[end:]
        assert (encoded.text, encoded.ids) == (text, reference_encode(text))


def test_edit_reencodes_only_adjacent_pieces(monkeypatch):
    encoder, _ = both_encoders()
    encoded = EncodedText(encoder, "one two three " * 1000)
    calls = []
    encode = encoder.ids_of
    monkeypatch.setattr(
        encoder,
        "ids_of",
        lambda piece, table: calls.append(piece) or encode(piece, table),
    )
    encoded.replace(7001, 7002, "zzz")
    assert len(calls) <= 4


def test_encode_revisions_matches_full_encoding_of_each_revision(spark):
    long_text = "x y" * 20_000
    histories = {
        "a café": (
            [(None, None, "'s"), (2, 6, "日本"), (0, None, " ")],
            ["a café's", "a 日本's", " a 日本's"],
        ),
        None: (
            [(-3, 99, "new"), None, (2, 1, "e"), (1, 99, None)],
            ["new", "new", "neew", "n"],
        ),
        "": ([], []),
        "unedited": (None, []),
        long_text: (
            [(30_000, 30_001, "z")],
            [long_text[:30_000] + "z" + long_text[30_001:]],
        ),
    }
    schema = "text string, edits array<struct<start: int, end: int, replacement: string>>, revisions int"
    docs_df = spark.createDataFrame(
        [(text, edits, 7) for text, (edits, _) in histories.items()] * 2, schema
    )
    actual = encode_revisions(docs_df, load_multilingual_vocabulary()).collect()
    assert len(actual) == 10
    for row in actual:
        assert row.revisions == [
            both_encoders()[1](text) for text in histories[row.text][1]
        ]
    assert (
        encode_revisions(docs_df.limit(0), load_multilingual_vocabulary()).collect()
        == []
    )


def test_texts_round_trip_through_token_id_arrays(spark):
    vocabulary = load_multilingual_vocabulary()
    texts = [None, "", "<|endoftext|> héllo", "ab" * 5_000, "x y" * 100_000]
    actual = collect_by_key(
        decode_tokens(encode_texts(documents(spark, texts), vocabulary), vocabulary)
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        assert actual[doc_id].token_ids == both_encoders()[1](text)
        assert (actual[doc_id].n_tokens, actual[doc_id].decoded) == (
            len(actual[doc_id].token_ids),
            text.encode(),
        )


def test_unknown_ids_decode_to_null(spark):
    vocabulary = load_multilingual_vocabulary()
    array_df = spark.createDataFrame(
        [(0, None), (1, [0, None]), (2, [-5]), (3, [10**6])],
        "id int, token_ids array<int>",
    )
    assert rows(decode_tokens(array_df, vocabulary), "id", "decoded") == [
        (0, b""),
        (1, None),
        (2, None),
        (3, None),
    ]
    binary_df = spark.createDataFrame(
        [(0, b"\0\0"), (1, packed([0]))], "id int, token_ids binary"
    )
    assert rows(decode_tokens(binary_df, vocabulary), "id", "decoded") == [
        (0, None),
        (1, b"!"),
    ]


def test_round_trip_report_digests_match_tiktoken(spark, small_dir):
    report = collect_by_key(queries.token_round_trip(spark, small_dir))
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        token_ids = both_encoders()[1](doc.text)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (packed(token_ids), doc.text.encode())
        ]
        assert list(report[doc.doc_id]) == [doc.doc_id, len(token_ids), *digests]
