"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII redaction and tokenization.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory with the labels and benchmark tables.
All stages but the last preserve their input columns, whatever their names, and update `n_chars` if the text changes.
Null and empty texts pass every stage and produce no tokens, long texts are not truncated, and empty input returns no
rows. Rows with the same id and text are deduplicated. Rows with a null id are never treated as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from gaugeloom.llm import bpe, decontamination, near_duplicates, pii, toxicity
from gaugeloom.llm.pii_examples import generate_synthetic_examples
from gaugeloom.llm.tables import (
    load_multilingual_vocabulary,
    rank_file_path,
    read_table,
    table_path,
    read_training_labels,
)
from gaugeloom.session import claim_output_folder
from gaugeloom.sources.folders import Folder

MAX_TOXICITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest-neighbour toxicity score is below MAX_TOXICITY.

    Documents exactly at the threshold are dropped. Ties between equidistant labelled examples go to the smaller doc_id.
    """
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    scored_df = toxicity.score_toxicity(
        docs.select("text", struct("*").alias("document")), model
    )
    return scored_df.filter(col("toxicity") < MAX_TOXICITY).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest doc_id in each group.

    Documents are near-duplicates if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping passages from the rest.

    Documents at exactly 5% are dropped.
    """
    return _with_char_count(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, card and phone numbers, ids and secrets with placeholders. Overlapping spans are merged."""
    return _with_char_count(
        pii.redact_pii(docs, pii.fit_span_model(generate_synthetic_examples()))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids and n_tokens for each document. BPE merges of equal rank are applied leftmost first."""
    return bpe.encode_texts(
        docs.select("doc_id", "text"), load_multilingual_vocabulary()
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", remove_benchmark_text),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet.

    Tables are written to `out`, or to a new directory under spark.checkpoint.dir. Writes are atomic, so rerunning
    with the same `out` resumes after the last completed stage. A rerun with different input files is rejected.
    """
    inputs = (
        Folder(spark, table_path(sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    )
    settings = {
        "stages": [name for name, _ in STAGES],
        "max_toxicity": MAX_TOXICITY,
        "vocabulary": rank_file_path(),
    }
    output_folder = claim_output_folder(spark, out, "corpus", inputs, **settings)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = output_folder / name
        table.publish(
            lambda staging: stage(spark, docs, sf_dir).write.parquet(staging.path)
        )
        docs = spark.read.parquet(table.path)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
