"""Helpers that build synthetic text and small tables for the corpus operator tests."""

import re
import string
from random import Random

import duckdb

from gaugeloom.llm.tables import SCHEMAS

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER_CASE)
    )


def blank_separated_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER_CASE))


def make_random_text(seed, n_words, vocabulary_size=5000):
    """Generate a space-separated string of random alphabetic words."""
    rng = Random(seed)
    word_ids = (rng.randrange(vocabulary_size) for _ in range(n_words))
    return " ".join(
        "w" + "".join(string.ascii_lowercase[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index (or key, if `texts` is a dict) as its `doc_id`."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def write_corpus(spark, corpus_dir, **tables):
    """Write every corpus table to Parquet from the given rows. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def run_duckdb_query(query, corpus_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pandas()
