"""Detect and redact PII: generate candidate spans, score them with boosted trees, and apply calibrated thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeloom.llm.boosting import BoostedTrees
from gaugeloom.llm.calibration import PlattScale
from gaugeloom.llm.frames import (
    columns_except,
    hash_sample,
    decode_strings,
    with_kernel_columns,
)
from gaugeloom.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    candidate_features,
    candidates,
    find_strict_spans,
    find_candidate_lines,
)

_SPANS_SCHEMA = "pii_spans array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"
_CALIBRATION_STRIDE = 4
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    scale: PlattScale
    thresholds: Mapping[str, float]

    def find(self, text: str) -> list[dict]:
        """Return strict matches and accepted candidates, sorted by start offset and then in the order of KINDS.

        Candidates are selected longest first, and one is dropped only if already selected spans cover all of it.
        """
        lines = list(find_candidate_lines(text))
        strict_spans = [
            (span, 1.0, True)
            for line in lines
            for span in find_strict_spans(text, *line)
        ]
        accepted = []
        for batch in batched(
            (candidate for line in lines for candidate in candidates(text, *line)),
            _CANDIDATE_BATCH_SIZE,
        ):
            probabilities = self.scale(
                self.trees.margins(
                    np.array(
                        [candidate_features(text, candidate) for candidate in batch]
                    )
                )
            )
            accepted += [
                (span, p, False)
                for (span, _), p in zip(batch, probabilities)
                if p >= self.thresholds[span.kind]
            ]
        covered, selected = np.zeros(len(text), bool), []
        for span, probability, is_certain in strict_spans + sorted(
            accepted, key=lambda x: (x[0].start - x[0].end, -x[1])
        ):
            if is_certain or not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                selected.append(
                    span._asdict() | {"probability": probability, "certain": is_certain}
                )
        return sorted(
            selected,
            key=lambda span: (span["start"], KINDS.index(span["kind"]), span["end"]),
        )


def sample_annotated_texts(
    annotated: DataFrame, max_examples: int = 20_000
) -> list[tuple[str, list[Span]]]:
    """Sample up to `max_examples` training texts with their `spans` (kind, start, end). Null spans count as empty."""
    sample = hash_sample(
        annotated.select("text", "spans").filter("text IS NOT NULL"),
        "text",
        max_examples,
    )
    return [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample.collect()
    ]


def fit_span_model(
    examples: Iterable[tuple[str, Iterable[Span]]], min_precision: float = 0.98
) -> SpanModel:
    """Train a classifier to predict whether a candidate exactly matches an annotated span.

    Every fourth text is held out to calibrate margins to probabilities and to select thresholds. Each kind gets the
    lowest threshold of at least 0.5 at which its accepted candidates reach `min_precision`.
    """
    rows = [
        (
            candidate_features(text, candidate),
            candidate.span in spans,
            candidate.span.kind,
            index % _CALIBRATION_STRIDE == 0,
        )
        for index, (text, spans) in enumerate(examples)
        for line in find_candidate_lines(text)
        for candidate in candidates(text, *line)
    ]
    if len({is_holdout for *_, is_holdout in rows}) < 2:
        raise ValueError(
            "too few annotated texts with candidates to both fit and calibrate"
        )
    features, labels, kinds, is_holdout = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibrator = PlattScale.fit(margins, labels)
    probabilities = calibrator(margins)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibrator, thresholds)


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `pii_spans` (kind, start, end, probability, certain), with offsets in code points. Does not shuffle.

    Spans marked `certain` match a strict pattern for an email or IP address, card or phone number, and may overlap
    each other. The model adds other formats of those, as well as national ids, bank accounts and secrets.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so
    duplicates are preserved and empty input returns no rows. An existing `pii_spans` column is replaced.
    """

    def find_spans(texts: pa.BinaryArray) -> dict:
        return {
            "pii_spans": [
                model.find(text) if text else [] for text in _prefilter_texts(texts)
            ]
        }

    return with_kernel_columns(docs, _SPANS_SCHEMA, lambda: find_spans)


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each `find_pii` span in `text` with a marker like `<EMAIL>`; overlapping spans share the first marker.

    Texts without spans, including null and empty ones, and all other columns are returned unchanged. Spans and
    texts may be of any length. Duplicate rows are preserved, and empty input returns no rows.
    """

    def redact(texts: pa.BinaryArray, is_null: pa.BooleanArray) -> dict:
        replacements = [
            _redact_text(text, model.find(text)) if text else None
            for text in _prefilter_texts(texts)
        ]
        return {
            "text": pc.if_else(
                is_null, None, pc.coalesce(pa.array(replacements, pa.binary()), texts)
            )
        }

    redacted = with_kernel_columns(
        docs, "text binary", lambda: redact, "text", docs["text"].isNull()
    )
    return redacted.withColumn("text", redacted["text"].cast("string")).select(
        *columns_except(docs, [])
    )


def _prefilter_texts(texts: pa.BinaryArray) -> list[str]:
    """Decode the texts, returning an empty string where no pattern can match to avoid decoding and searching those."""
    return decode_strings(
        pc.if_else(pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, b"")
    )


def _redact_text(text: str, spans: list[dict]) -> bytes | None:
    """Return the text with its spans replaced by markers, or None if there are no spans."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]]).encode() if spans else None


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        accepted = probabilities >= threshold
        if labels[accepted].sum() >= min_precision * accepted.sum():
            break
    return float(threshold)
