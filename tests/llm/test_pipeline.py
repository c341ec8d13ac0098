import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gaugeloom.llm.bpe import decode_tokens
from gaugeloom.llm.tables import load_multilingual_vocabulary
from gaugeloom.session import checkpoint
from tests.llm.support import collect_by_key, make_random_text, write_corpus
from tests.support import rows


def test_pipeline_applies_all_stages_and_resumes_on_rerun(
    spark, tmp_path, out, monkeypatch
):
    # "grr" is a placeholder toxic term, and the email address is synthetic.
    benchmark_text = make_random_text(900, 20)
    clean_texts = {n: make_random_text(n, 80) for n in range(120)} | {
        500: None,
        501: "",
    }
    toxic_texts = {n: f"{make_random_text(n, 80)} grr" for n in range(200, 221)}
    other_texts = {
        300: f"{clean_texts[7]} and more",
        301: make_random_text(220, 80),
        302: f"{make_random_text(302, 30)} {benchmark_text}",
        303: f"{make_random_text(303, 900)} {benchmark_text}",
        304: "write to jo@example.org",
    }
    records = [
        (n, text, "en", "web", text and len(text) or 0)
        for n, text in (clean_texts | toxic_texts | other_texts).items()
    ]
    labels = [(n, 1, int(n in toxic_texts)) for n in [*range(120), *range(200, 220)]]
    corpus_dir = write_corpus(
        spark,
        tmp_path / "in",
        documents=records + records[:1],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    decoded = decode_tokens(
        corpus_pipeline.run_pipeline(spark, corpus_dir, out),
        load_multilingual_vocabulary(),
    ).collect()
    expected = clean_texts | {
        500: "",
        301: other_texts[301],
        303: f"{make_random_text(303, 900)} \n",
        304: "write to <EMAIL>",
    }
    assert sorted((row.doc_id, row.decoded.decode()) for row in decoded) == sorted(
        expected.items()
    )
    redacted = spark.read.parquet(f"{out}/pii")
    assert (
        redacted.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    )
    assert collect_by_key(redacted)[304].n_chars == len(expected[304])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run_pipeline(spark, corpus_dir, out).count() == len(expected)
    with pytest.raises(ValueError, match="differ in input files"):
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path / "other", documents=records[:2]), out
        )


def test_stages_handle_ties_long_texts_and_column_name_collisions(spark, tmp_path):
    # The secret is a dummy value.
    benchmark_text = make_random_text(900, 13)
    long_text = make_random_text(1, 60_000)
    secret = "Zx81Qw" * 900
    records = [
        (9, make_random_text(2, 104)),
        (3, make_random_text(2, 84)),
        (4, f"{make_random_text(4, 247)} {benchmark_text}"),
        (5, f"{long_text} token={secret}"),
    ]
    docs = spark.createDataFrame(
        [*records, (None, "no id"), (None, "no id")], "doc_id bigint, text string"
    )
    colliding_columns = [
        "toxicity",
        "document",
        "key",
        "kept",
        "row",
        "original",
        "contaminated",
        "pii_spans",
        "n_tokens",
    ]
    docs = docs.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    corpus_dir = write_corpus(spark, tmp_path, benchmark=[(1, benchmark_text)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, corpus_dir))
    expected = [
        (None, "no id"),
        (None, "no id"),
        records[1],
        (5, f"{long_text} token=<SECRET>"),
    ]
    assert rows(docs) == [
        (*row, *["mine"] * len(colliding_columns)) for row in expected
    ]
    decoded = decode_tokens(
        corpus_pipeline.tokenize(spark, docs, corpus_dir),
        load_multilingual_vocabulary(),
    )
    assert rows(decoded.selectExpr("doc_id", "string(decoded)")) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path)).collect()
        == []
    )
