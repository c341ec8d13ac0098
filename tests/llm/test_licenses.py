import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeloom.llm import queries
from gaugeloom.llm.license_templates import LICENSE_NAMES
from gaugeloom.llm.licenses import TemplateAutomaton, scan_licenses
from gaugeloom.llm.words import Words
from tests.llm.support import alphanumeric_words, collect_by_key, documents

MARKUP = """a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";words="2">> d
    <<var;name="y";match="a|b c">>"""
EQUIVALENT_REGEX = re.compile("a(bc?)?.{0,2}d(a|bc)")


@settings(database=None, deadline=None, max_examples=300)
@given(texts=st.lists(st.text("abcd", max_size=14), min_size=1, max_size=3))
def test_template_automaton_matches_equivalent_regex(texts):
    expected, offset = {}, 0
    for text in texts:
        for start in range(len(text)):
            if ends := [
                end
                for end in range(len(text) + 1)
                if EQUIVALENT_REGEX.fullmatch(text, start, end)
            ]:
                expected.setdefault(offset + max(ends), offset + start)
        offset += len(text)
    _, starts, ends = TemplateAutomaton([MARKUP]).matches(
        Words.of(" ".join(text) for text in texts)
    )
    assert dict(zip(ends, starts)) == expected


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        'a <<var;name="x">>',
        "",
    ],
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])


def test_scan_allows_variation_only_in_replaceable_and_optional_text(spark):
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy of this font, to deal in
        the Software without restriction, including the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies"""
    texts = [
        f"Copyright (c) 2020 Some One\n\n{grant.upper()}",
        grant.replace("free of charge", "for a fee"),
        "Licensed under CC BY-NC 4.0.",
        "word " * 300_000 + "the MIT-license",
        "mit",
        "license",
    ]
    actual = collect_by_key(scan_licenses(documents(spark, texts)))
    spans = {
        doc_id: [(x.label, x.first_word, x.end_word) for x in row.licenses]
        for doc_id, row in actual.items()
    }
    assert spans == {
        0: [("mit", 0, actual[0].n_words)],
        1: [],
        2: [("cc-by-nc", 0, 7), ("cc-by", 2, 4)],
        3: [("mit", 300_001, 300_003)],
        4: [],
        5: [],
    }
    assert actual[2].n_license_words == 7


def test_creative_commons_labels_include_all_restrictions(spark):
    actual = collect_by_key(
        scan_licenses(
            documents(spark, ["CC BY-NC-ND", "Creative Commons Attribution 4.0"])
        )
    )
    labels = [{x.label for x in actual[doc_id].licenses} for doc_id in (0, 1)]
    assert labels == [{"cc-by", "cc-by-nc", "cc-by-nc-nd"}, {"cc-by"}]


def test_license_report_counts_all_license_mentions(spark, small_dir):
    report = collect_by_key(queries.license_report(spark, small_dir))
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        words, row = alphanumeric_words(doc.text), report[doc.doc_id]
        names = [(label, name.lower().split()) for label, name in LICENSE_NAMES]
        starts = range(len(words))
        mentions = [
            (i, label)
            for i in starts
            for label, name in names
            if words[i : i + len(name)] == name
        ]
        assert (row.n_words, row.n_base) == (len(words), len(mentions))
        assert (row.first_word, row.last_word) == (
            (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        )
        assert row.base_labels == ",".join(sorted({label for _, label in mentions}))
        assert {label for _, label in mentions} <= set(
            row.labels.split(",")
        ) and 0 <= row.score <= 1
    assert {"apache,apache-2.0", "gpl,gpl-3.0", "all-rights-reserved"} <= {
        row.labels for row in report.values()
    }
