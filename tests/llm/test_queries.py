"""Tests shared across report queries: edge-case rows, empty tables, and parity with the reference SQL."""

import zlib

import pytest
from pyspark.sql.functions import lit

from gaugeloom.llm import queries, statements
from gaugeloom.llm.bpe import decode_tokens, encode_texts
from gaugeloom.llm.licenses import scan_licenses
from gaugeloom.llm.tables import load_multilingual_vocabulary
from gaugeloom.session import run_concurrently
from tests.llm.support import (
    run_duckdb_query,
    documents,
    make_random_text,
    write_corpus,
)
from tests.support import assert_frames_equal, rows

PER_DOCUMENT_QUERIES = [
    queries.license_report,
    queries.contamination_report,
    queries.token_round_trip,
    queries.shard_manifest,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.duplicate_groups,
    queries.pii_report,
    queries.source_mix,
]
OTHER_QUERIES = [
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.filter_interactions,
    queries.whitened_embeddings,
]
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, make_random_text(1, 100_000)),
    *[(5, "twice")] * 2,
    (None, "no id"),
    (6, "é"),
]


def results(spark, reports, corpus_dir):
    return run_concurrently(
        spark,
        *(
            lambda report=report: report(spark, corpus_dir).collect()
            for report in reports
        ),
    )


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS
        ],
        labels=[
            (1, 0, 1),
            (2, None, None),
            (None, 1, 1),
            (4, 1, 0),
            (5, 1, 0),
            (5, 0, 1),
            (6, 1, 0),
            (99, 1, 1),
        ],
        benchmark=[(None, None), (1, ""), (2, "twice"), (2, "twice")],
        pages=[(None, None, None), (1, "", ""), (1, "", "")],
        embeddings=[(None, [1.0]), (0, [1.0]), (50, None), (1, [])],
    )


def test_reports_return_one_row_per_edge_case_document(spark, odd_corpus):
    for report_rows in results(spark, PER_DOCUMENT_QUERIES, odd_corpus):
        assert sorted((row.doc_id for row in report_rows), key=str) == sorted(
            (doc_id for doc_id, _ in EDGE_CASE_TEXTS), key=str
        )
        assert all(0 <= row.score <= 1 for row in report_rows if "score" in row)


def test_reports_handle_edge_case_pages_and_embeddings(spark, odd_corpus):
    verdicts, neighbors, audit, whitened = results(spark, OTHER_QUERIES, odd_corpus)
    assert [(row.host, row.path, row.rule, row.verdict) for row in verdicts] == [
        ("", "", None, "allow")
    ] * 3
    assert list(map(tuple, neighbors)) == [(0, 1, 1, 0)]
    assert len(audit) == 600 and {
        row.kept + row.removed for row in audit if row.step == 1
    } == {len(EDGE_CASE_TEXTS)}
    assert {row.vec_id: row.whitened for row in whitened} == pytest.approx(
        {None: 0.5**0.5, 0: 0.5**0.5, 1: -(2**0.5)}
    )


def test_shard_manifest_measures_size_in_utf8_bytes(spark, odd_corpus):
    actual = rows(
        queries.shard_manifest(spark, odd_corpus).filter("doc_id IN (1, 6)"),
        "size",
        "text_crc32",
        "law",
    )
    assert actual == [(1, 0, "rows"), (3, zlib.crc32("é".encode()), "rows")]


def test_empty_tables_return_no_rows(spark, tmp_path):
    reports = [*PER_DOCUMENT_QUERIES, *OTHER_QUERIES]
    assert results(spark, reports, write_corpus(spark, tmp_path)) == [[]] * len(reports)


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").collect()
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if zlib.crc32(str(doc_id).encode()) % 5 == 0
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in labels
    ]
    reports = PER_DOCUMENT_QUERIES[4:6]
    flipped_dir = write_corpus(spark, tmp_path, documents=docs, labels=flipped_labels)
    for before, after in zip(
        results(spark, reports, tiny_dir), results(spark, reports, flipped_dir)
    ):
        assert sorted(before) == sorted(after)


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.contamination_report, statements.CONTAMINATION_REPORT_SQL),
        (queries.duplicate_groups, statements.DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.filter_interactions, statements.FILTER_INTERACTIONS_SQL),
    ],
    ids=["contamination", "duplicates", "nearest", "filters"],
)
def test_reports_match_reference_sql(spark, small_dir, report, statement):
    assert_frames_equal(
        report(spark, small_dir), run_duckdb_query(statement, small_dir)
    )


def test_license_scan_and_tokenization_overwrite_only_output_columns(spark):
    column_names = [
        "licenses",
        "n_words",
        "token_ids",
        "n_tokens",
        "decoded",
        "input_0",
    ]
    docs = documents(spark, ["MIT License"]).withColumns(
        dict.fromkeys(column_names, lit("mine"))
    )
    vocabulary = load_multilingual_vocabulary()
    (row,) = decode_tokens(
        encode_texts(scan_licenses(docs), vocabulary), vocabulary
    ).collect()
    assert (row.licenses[0].label, row.n_words, row.decoded, row.input_0) == (
        "mit",
        2,
        b"MIT License",
        "mine",
    )
    assert row.n_tokens == len(row.token_ids) and len(row) == len(row.asDict())
