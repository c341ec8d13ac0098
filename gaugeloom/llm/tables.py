"""Readers for the corpus tables and the public vocabulary, and the train/holdout split of the labels."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gaugeloom.llm.bpe import Vocabulary

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_N_FOLDS = 5


def table_path(corpus_dir: str, name: str) -> str:
    if name not in SCHEMAS:
        raise ValueError(f"a corpus has no table {name!r}; it has {list(SCHEMAS)}")
    return f"{str(corpus_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. The table must contain at least the SCHEMAS columns that its operators use."""
    return spark.read.parquet(table_path(corpus_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of doc_ids whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % _N_FOLDS == 0


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def rank_file_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the multilingual byte-level vocabulary in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {RANK_FILE}, or set TOKENIZER_DIR to it"
        )
    return Path(directory) / RANK_FILE


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.read(rank_file_path(tokenizer_dir))
