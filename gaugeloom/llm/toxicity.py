"""Score toxicity by k-nearest-neighbor voting over labelled examples, using exact TF-IDF cosine over all words.

A text's neighbors are its k nearest toxic and k nearest non-toxic examples, each weighted by its cosine similarity.
An insult may be only a few words in a long text, so a toxic neighbor may match on topic alone. Its toxic vote is
therefore limited to the part of the similarity that comes from terms associated with toxic labels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gaugeloom.llm.block_max import BlockMaxIndex, SparseVectors
from gaugeloom.llm.calibration import PlattScale, sigmoid
from gaugeloom.llm.frames import hash_sample, to_list_array, with_kernel_columns
from gaugeloom.llm.ragged import (
    offsets_from_parent_indices,
    offsets_from_sizes,
    gather_list_indices,
)
from gaugeloom.llm.words import Words, mix64
from gaugeloom.operators.keyed import broadcast_if_few_rows, distribute
from gaugeloom.session import checkpoint

# Priors: one term in ten thousand is toxic, and a tenth of a toxic term's occurrences are independent of the label.
TOXIC_TERM_ODDS = 1e-4
TERM_NOISE_COUNT = 0.1
# Offset added to votes before taking the logarithm for calibration.
MIN_VOTE = 1e-4

_DEDUP_NUM_HASHES = 3
_DEDUP_SHINGLE_SIZE = 5
_TEXT_BATCH_SIZE = 32
_NEIGHBORS_SCHEMA = (
    "neighbors array<struct<doc_id: bigint, toxic: int, share: double, vote: double>>"
)


@dataclass(frozen=True)
class LabelledExamples:
    """Term counts of the labelled examples, sorted by doc_id. `hashes` and `idf` are indexed by term id.

    Only this compact form is broadcast. Each worker builds the indexes from it once.
    """

    ids: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    hashes: pd.Index
    idf: np.ndarray

    @cached_property
    def indexes(self) -> list[tuple[BlockMaxIndex, np.ndarray]]:
        """One (search index, doc ids) pair per label: non-toxic first, then toxic."""
        label_indexes = []
        for rows in (np.flatnonzero(self.labels == label) for label in (0, 1)):
            parent_idx, entry_idx = gather_list_indices(self.bounds, rows)
            vectors = self.unit_vectors(
                SparseVectors(
                    len(rows), parent_idx, self.terms[entry_idx], self.counts[entry_idx]
                )
            )
            label_indexes.append(
                (BlockMaxIndex(vectors, len(self.idf)), self.ids[rows])
            )
        return label_indexes

    @cached_property
    def uses(self) -> np.ndarray:
        """Each term's document frequency among the non-toxic and among the toxic examples."""
        flat_idx = 2 * self.terms + self.labels.repeat(np.diff(self.bounds))
        return np.bincount(flat_idx, minlength=2 * len(self.idf)).reshape(-1, 2)

    def unit_vectors(self, counts: SparseVectors) -> SparseVectors:
        """Convert term counts to L2-normalized TF-IDF vectors with sublinear term frequency."""
        weights = (1 + np.log(counts.weights, dtype=float)) * self.idf[counts.terms]
        return counts._replace(
            weights=weights
            / np.sqrt(np.bincount(counts.owners, weights**2))[counts.owners]
        )

    def term_toxicity(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each term is toxic rather than background, given its counts by label."""
        base_rate = (np.diff(self.bounds) @ self.labels + 1) / (len(self.terms) + 2)
        toxic_rate = 1 - TERM_NOISE_COUNT * (1 - base_rate)
        return sigmoid(
            np.log(TOXIC_TERM_ODDS)
            + doc_freqs @ np.log([TERM_NOISE_COUNT, toxic_rate / base_rate])
        )


@dataclass(frozen=True)
class ToxicityModel:
    examples: Broadcast[LabelledExamples]
    k: int
    scale: PlattScale = PlattScale(slope=0.0, intercept=-np.inf)

    def judge(
        self, texts: pa.BinaryArray, query_ids: np.ndarray, query_labels: np.ndarray
    ) -> pa.StructArray:
        """Return each text's `toxicity` and `neighbors`. Examples (label other than -1) are scored leave-one-out.

        Out-of-vocabulary terms only increase the norm of a text's vector. That scales all its similarities equally,
        so it changes neither their ranking nor their shares.
        """
        examples, matches = self.examples.value, []
        vectors = examples.unit_vectors(
            _count_terms(Words.split(texts), examples.hashes)
        )
        doc_freqs = examples.uses[vectors.terms] - (
            query_labels[vectors.owners, None] == [0, 1]
        )
        toxic_vectors = vectors._replace(
            weights=vectors.weights * examples.term_toxicity(doc_freqs)
        )
        for label, (index, ids) in enumerate(examples.indexes):
            query_idx, example_idx, cosines = index.nearest(vectors, self.k + 1)
            selected = np.flatnonzero(
                (ids[example_idx] != query_ids[query_idx])
                | (query_labels[query_idx] != label)
            )
            selected = selected[
                np.arange(len(selected))
                - np.searchsorted(query_idx[selected], query_idx[selected])
                < self.k
            ]
            query_idx = query_idx[selected]
            example_idx = example_idx[selected]
            cosines = cosines[selected]
            votes = (
                index.products(toxic_vectors, query_idx, example_idx)
                if label
                else np.zeros(len(query_idx))
            )
            matches.append(
                (
                    query_idx,
                    ids[example_idx],
                    np.full(len(query_idx), label),
                    cosines,
                    votes,
                )
            )
        query_idx, ids, labels, cosines, votes = map(np.concatenate, zip(*matches))
        order = np.lexsort((ids, -cosines.round(12), query_idx))
        total = np.bincount(query_idx, cosines)[query_idx]
        fields = {
            "doc_id": ids,
            "toxic": labels,
            "share": cosines / total,
            "vote": votes / total,
        }
        neighbors = to_list_array(
            offsets_from_parent_indices(query_idx[order], len(texts)),
            {n: c[order] for n, c in fields.items()},
        )
        toxicity = self.scale(
            np.log(MIN_VOTE + np.bincount(query_idx, fields["vote"], len(texts)))
        )
        return pa.StructArray.from_arrays(
            [toxicity, neighbors], ["toxicity", "neighbors"]
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, k: int = 10, max_examples: int = 6_000
) -> ToxicityModel:
    """Index labelled examples by all their terms and calibrate the model on their leave-one-out votes.

    `labels` has the columns doc_id and toxic. At most `max_examples` labelled documents are sampled, which bounds the
    model size and the scoring time per text. Document frequencies are computed over all of `docs`.

    Null labels and ids are ignored. An id with several labels is toxic if any of them is, and near-duplicates count as
    one example. If there are no examples, every score is 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    model = ToxicityModel(
        docs.sparkSession.sparkContext.broadcast(_collect_examples(examples, docs)), k
    )
    scored = _apply_model(
        distribute(examples, "doc_id"), model, col("doc_id"), col("toxic")
    )
    votes = scored.selectExpr(
        "doc_id", "toxic", "aggregate(neighbors.vote, 0D, (a, b) -> a + b) AS vote"
    ).toArrow()
    _, toxic, vote = (column.to_numpy() for column in votes.sort_by("doc_id").columns)
    return (
        replace(model, scale=PlattScale.fit(np.log(MIN_VOTE + vote), toxic))
        if len(vote)
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the calibrated probability, and the `neighbors` that explain it, nearest first.

    Each neighbor has its doc_id, its `toxic` label, its `share` of the total cosine similarity, and the part of that
    share that counts as a toxic `vote`. Scoring uses only the text, without truncation, and needs no shuffle.

    A null or empty text has no neighbors and gets the score for zero votes. Similarity ties are broken by doc_id.
    Duplicate rows are each scored, empty input returns no rows, and existing columns with these names are replaced.
    """
    return _apply_model(docs, model, lit(0), lit(-1))


def _apply_model(
    docs: DataFrame, model: ToxicityModel, query_id: Column, query_label: Column
) -> DataFrame:
    def score_texts(texts: pa.BinaryArray, *query_columns: pa.Array) -> dict:
        chunks = (
            slice(start, start + _TEXT_BATCH_SIZE)
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        results = [
            model.judge(
                texts[chunk], *(column[chunk].to_numpy() for column in query_columns)
            )
            for chunk in chunks
        ]
        return dict(zip(("toxicity", "neighbors"), pa.concat_arrays(results).flatten()))

    return with_kernel_columns(
        docs,
        f"toxicity double, {_NEIGHBORS_SCHEMA}",
        lambda: score_texts,
        "text",
        query_id,
        query_label,
    )


def _collect_examples(examples: DataFrame, docs: DataFrame) -> LabelledExamples:
    def count_all_terms(texts: pa.BinaryArray) -> dict:
        words = Words.split(texts)
        vocabulary = pd.Index(np.unique(words.hashes.view(np.int64)))
        counts = _count_terms(words, vocabulary)
        entries = {"term": vocabulary.to_numpy()[counts.terms], "n": counts.weights}
        return {
            "counts": to_list_array(
                offsets_from_parent_indices(counts.owners, len(texts)), entries
            )
        }

    with_counts = with_kernel_columns(
        examples, "counts array<struct<term: bigint, n: int>>", lambda: count_all_terms
    )
    table = with_counts.drop("text").toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    labels = table["toxic"].to_numpy()
    count_lists = table["counts"].combine_chunks()
    hashes, counts = (column.to_numpy() for column in count_lists.flatten().flatten())
    term_ids, hashes = pd.factorize(pd.Index(hashes))
    entries = term_ids.astype(np.int32), counts.astype(
        np.min_scalar_type(counts.max(initial=0))
    )
    return LabelledExamples(
        ids,
        labels,
        offsets_from_sizes(count_lists.value_lengths()),
        *entries,
        hashes,
        _compute_idf(docs, hashes),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample of (doc_id, toxic, text) without near-duplicates, which would bias term statistics."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(int(toxic > 0)) AS toxic"))
    )
    sampled_labels = broadcast_if_few_rows(
        hash_sample(doc_labels, "doc_id", max_examples), max_examples
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    hashed = with_kernel_columns(
        texts.agg(F.max("text").alias("text")),
        "signatures array<bigint>",
        lambda: _minhash_signatures,
    )
    hashed = checkpoint(hashed)
    buckets = hashed.selectExpr(
        "doc_id", "toxic", "explode(signatures) AS signature"
    ).groupBy("toxic", "signature")
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = broadcast_if_few_rows(
        min_id_counts.where(col("count") == _DEDUP_NUM_HASHES), max_examples
    )
    return hashed.join(canonical_ids, "doc_id", "left_semi").drop("signatures")


def _minhash_signatures(texts: pa.BinaryArray) -> dict:
    """Compute `_DEDUP_NUM_HASHES` independent MinHash values over each text's shingles."""
    shingles, offsets = Words.split(texts).shingles(_DEDUP_SHINGLE_SIZE)
    seeds = np.arange(_DEDUP_NUM_HASHES, dtype=np.uint64)
    rehashed = mix64(shingles[:, None] ^ seeds)
    minhashes = [
        rehashed[start:end].min(axis=0) if end > start else seeds
        for start, end in pairwise(offsets)
    ]
    return {"signatures": [row.view(np.int64) for row in minhashes]}


def _compute_idf(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute smoothed IDF over all documents. A sentinel term appended to every document gives the document count."""

    def extract_distinct_terms(texts: pa.BinaryArray) -> dict:
        counts = _count_terms(Words.split(texts), vocabulary)
        return {
            "terms": to_list_array(
                offsets_from_parent_indices(counts.owners, len(texts)), counts.terms
            )
        }

    doc_terms = with_kernel_columns(
        docs.select("text"), "terms array<int>", lambda: extract_distinct_terms
    )
    doc_counts = (
        doc_terms.selectExpr(f"explode(array_append(terms, {len(vocabulary)})) AS term")
        .groupBy("term")
        .count()
    )
    table = doc_counts.toArrow()
    doc_freqs = np.zeros(len(vocabulary) + 1)
    doc_freqs[table["term"].to_numpy()] = table["count"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _count_terms(words: Words, vocabulary: pd.Index) -> SparseVectors:
    """Count the occurrences of each vocabulary term in each text."""
    term_ids = vocabulary.get_indexer(words.hashes.view(np.int64))
    stride = len(vocabulary) + 1
    in_vocab = np.flatnonzero(term_ids >= 0)
    flat_idx, counts = np.unique(
        words.owners[in_vocab] * stride + term_ids[in_vocab], return_counts=True
    )
    return SparseVectors(words.n_texts, *np.divmod(flat_idx, stride), counts)
