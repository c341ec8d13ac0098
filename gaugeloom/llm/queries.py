"""Compact reports that run each corpus operator on its full table. Each report is a function of (spark, corpus_dir)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, exp, expr, lit

from gaugeloom.llm import (
    bpe,
    decontamination,
    filter_audit,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    sharding,
    toxicity,
    whitening,
)
from gaugeloom.llm.bottom_k import SimilarityConfig
from gaugeloom.llm.license_templates import LICENSE_NAMES
from gaugeloom.llm.pii_candidates import CERTAIN_KINDS
from gaugeloom.llm.pii_examples import generate_synthetic_examples
from gaugeloom.llm.tables import (
    is_held_out,
    load_multilingual_vocabulary,
    read_table,
    read_training_labels,
)
from gaugeloom.llm.url_filters import UrlRule, filter_urls, label_junk_pages
from gaugeloom.llm.vector_search import quantize_embeddings, top_inner_products
from gaugeloom.operators.keyed import repartition_small_scan
from gaugeloom.session import checkpoint, local_table

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Rejection predicates: too short, repetitive, too much uppercase, markup symbols, or a duplicate of an earlier text.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "has_symbols",
    "E": "is_later_copy",
}


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's license name matches (the base matches), all labels, and fraction of license text."""
    scanned_df = licenses.scan_licenses(_read_documents(spark, corpus_dir))
    return scanned_df.withColumn(
        "names", F.filter("licenses", lambda x: x.template < len(LICENSE_NAMES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "n_license_words / greatest(n_words, 1) AS score",
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    overlaps_df = decontamination.find_overlaps(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return overlaps_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode_texts(
        _read_documents(spark, corpus_dir), vocabulary, packed=True
    )
    return bpe.decode_tokens(encoded_df, vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_manifest(
    spark: SparkSession, corpus_dir: str, n_shards: int = 8
) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shard row counts differ by at most one."""
    manifest_df = read_table(spark, corpus_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return sharding.assign_shards(manifest_df, "doc_id", n_shards).selectExpr(
        *manifest_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled nearest neighbours used to compute it."""
    docs_df = _read_documents(spark, corpus_dir)
    model = toxicity.fit_toxicity(docs_df, read_training_labels(spark, corpus_dir))
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        expr("int(toxicity >= 0.5) AS predicted"),
        expr(
            "array_join(CAST(neighbors.doc_id AS array<string>), ',') AS neighbor_ids"
        ),
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's junk rate."""
    pages_df = read_table(spark, corpus_dir, "pages")
    return filter_urls(
        pages_df.select("page_id", "url"), label_junk_pages(pages_df), rules
    ).drop("url")


def quality_scores(
    spark: SparkSession, corpus_dir: str, pass_mark: float = 0.3
) -> DataFrame:
    """Return each document's Bradley-Terry score, calibrated so the low-quality quantile maps to `pass_mark`."""
    labels_df = read_training_labels(spark, corpus_dir)
    features_df = checkpoint(
        quality.with_features(_read_documents(spark, corpus_dir)).drop("text")
    )
    ranked_df = quality.with_strengths(
        features_df,
        quality.fit_ranking(features_df, quality.preferences_from_labels(labels_df)),
    )
    threshold = quality.strength_quantile(
        ranked_df, quality.estimate_low_quality_fraction(ranked_df, labels_df)
    )
    reference_strength = threshold - math.log(pass_mark / (1 - pass_mark))
    score = 1 / (1 + exp(reference_strength - col("strength")))
    predicted = (score >= pass_mark).cast("int")
    return ranked_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def duplicate_groups(
    spark: SparkSession, corpus_dir: str, percent: int = 85
) -> DataFrame:
    """Map each document to the lowest doc_id in its near-duplicate group, and flag that representative."""
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, corpus_dir), SimilarityConfig(percent)
    )


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each vector whose id is a multiple of `query_every`."""
    vectors_df = quantize_embeddings(read_table(spark, corpus_dir, "embeddings"))
    return top_inner_products(
        vectors_df, vectors_df.filter(col("vec_id") % query_every == 0), k
    )


def pii_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of those marked `certain` (the base spans)."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    pii_df = pii.find_pii(
        _read_documents(spark, corpus_dir),
        pii.fit_span_model(generate_synthetic_examples()),
    )
    return pii_df.withColumn(
        "base", F.filter("pii_spans", lambda x: x.certain)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, x -> x.kind = '{kind}'))) AS n_{kind}"
            for kind in CERTAIN_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('pii_spans')} AS spans",
    )


def source_mix(
    spark: SparkSession,
    corpus_dir: str,
    weights: Sequence[float] = (3, 1, 2),
    percent: int = 150,
    max_epochs: int = 2,
) -> DataFrame:
    """Return each document's sampled word count, source size and target for a mix sized at `percent` of the corpus.

    `weights` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    sized_df = checkpoint(
        mixing.with_sizes(_read_documents(spark, corpus_dir, "source")).drop("text")
    )
    docs_df = sized_df.withColumn("sources", array("source"))
    sizes = mixing.pattern_sizes(docs_df)
    source_names = sorted(
        (source for (source,) in sizes), key=lambda source: (source is None, source)
    )
    word_budget = Fraction(percent * sum(sizes.values()), 100)
    mix = mixing.plan_mix(
        docs_df, dict(zip(source_names, cycle(weights))), word_budget, max_epochs
    )
    target_rows = (
        ([name], mix.source_sizes[name], float(mix.targets[name]))
        for name in source_names
    )
    targets_df = local_table(
        spark, target_rows, "sources array<string>, source_size bigint, target double"
    )
    return (
        mixing.with_copy_assignments(docs_df, mix)
        .join(broadcast(targets_df), "sources")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(taken_for) AS taken",
            "source",
        )
    )


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count kept and removed documents, and removals by label, per source, AUDITED_FILTERS permutation and step."""
    texts_df = _read_documents(spark, corpus_dir, "source").withColumn(
        "has_symbols", col("text").rlike("[#$%&*|]")
    )
    docs_df = filter_audit.with_duplicate_flag(
        checkpoint(filter_audit.with_text_metrics(texts_df).drop("text"))
    )
    label_aggs = expr("bool_or(quality = 1) AS good"), expr(
        "bool_or(toxic = 1) AS toxic"
    )
    labels_df = (
        read_table(spark, corpus_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    return filter_audit.audit_filters(
        docs_df.join(labels_df.hint("merge"), "doc_id", "left"),
        filters={name: expr(condition) for name, condition in AUDITED_FILTERS.items()},
        part=coalesce("source", lit("")),
        tags={name: col(name) for name in ("good", "toxic")},
        separator="",
    ).selectExpr("* EXCEPT (shapley)", "shapley")


def whitened_embeddings(
    spark: SparkSession, corpus_dir: str, n_components: int = 32
) -> DataFrame:
    """Return the whitened value and whitening diagnostics for each valid embedding and principal component."""
    embeddings_df = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = whitening.fit_whitening(
        embeddings_df, n_components, whitening.Quantizer(scale=64, offset=1_000_000)
    )
    whitened_df = whitening.whiten(embeddings_df, model)
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )


def _read_documents(
    spark: SparkSession, corpus_dir: str, *extra_cols: str
) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, corpus_dir, "documents").select(
            "doc_id", "text", *extra_cols
        ),
        "doc_id",
    )
