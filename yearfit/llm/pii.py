"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict rules match the unambiguous cases, and their matches always take precedence. For the rest, such as national
phone formats, mistyped cards, IPv6 and spelled-out addresses, lenient generators produce overlapping candidates.
Boosted trees score each on its format and context, and a calibrated threshold per kind selects those to redact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, exists, inline, lit, struct, xxhash64

from yearfit.llm.batches import chunk_udf, text_or_empty
from yearfit.llm.boosting import BoostedTrees, best_threshold, fit_platt, sigmoid
from yearfit.llm.pii_candidates import (
    KINDS,
    TRIGGER_PATTERN,
    candidate_spans,
    extract_features,
    rule_spans,
)
from yearfit.llm.spans import SPANS_TYPE, Span, redact

# Maximum number of candidates whose features are held in memory at once.
_CANDIDATES_PER_CALL = 20_000

_SPAN_FIELDS = ("kind", "start", "end")


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, Platt scaling coefficients for their margins, and a probability threshold for each PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate exactly matches a PII span."""
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans of each text, sorted by kind and then by start offset."""
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER_PATTERN))
        candidate_texts = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        spans_by_row = [[] for _ in range(len(texts))]
        for row, span in self._accepted(candidate_texts):
            spans_by_row[row].append(span)
        for row, text in candidate_texts.items():
            spans_by_row[row] = _resolve_overlaps(text, spans_by_row[row])
        return spans_by_row

    def redacted(self, texts: pa.Array) -> list[str | None]:
        """Return each text with its PII spans redacted, or None for texts with nothing to redact."""
        return [
            redact(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(self.spans(texts))
        ]

    def _accepted(self, texts: dict[int, str]) -> Iterator[tuple[int, Span]]:
        candidates = (
            (row, span) for row, text in texts.items() for span in candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_CALL)):
            features = np.array(
                [extract_features(texts[row], span) for row, span in batch]
            )
            for (row, span), probability in zip(
                batch, self.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    yield row, span._replace(score=probability, by_rule=False)


def train_pii_detector(
    examples: DataFrame, max_candidates: int = 200_000, recall_weight: float = 2.0
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans``, each with ``kind, start, end``.

    Executors generate and label candidates for all rows, and a random sample of up to ``max_candidates`` is used for
    training. Candidates from a quarter of the texts are held out to calibrate the scores and to tune each kind's
    threshold, weighting recall ``recall_weight`` times as much as precision.
    """
    featurize_udf = chunk_udf(
        lambda: _featurize_candidates,
        "array<struct<kind: string, start: int, end: int, features: array<int>>>",
    )
    texts_df = examples.select(text_or_empty("text").alias("text"), "spans")
    candidates_df = texts_df.withColumn("candidates", featurize_udf("text")).select(
        "spans", xxhash64("text").alias("source"), inline("candidates")
    )
    candidate = struct(*_SPAN_FIELDS)
    is_match = exists(
        "spans",
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS))
        == candidate,
    )
    sample = (
        candidates_df.withColumn("label", coalesce(is_match, lit(False)))
        .drop("spans")
        .orderBy(xxhash64("source", *_SPAN_FIELDS))
        .limit(max_candidates)
        .toArrow()
    )
    labels, kinds, text_hashes = (
        sample[name].to_numpy() for name in ("label", "kind", "source")
    )
    held_out = text_hashes % 4 == 0
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError(
            "there are too few examples: fitting and calibration each need true and false candidates"
        )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(labels), -1)
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_platt(margins, labels)
    scores = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: best_threshold(
            scores[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def find_pii(
    docs: DataFrame,
    detector: PiiDetector,
    text_column: str = "text",
    output: str = "pii",
) -> DataFrame:
    """Add or replace the ``output`` column with each text's PII spans, sorted by kind and then by start offset.

    Null and empty texts have no spans. Texts are not truncated, and each row is scanned independently, including
    duplicates. Other columns are preserved, and empty input produces empty output.
    """
    return docs.withColumn(
        output,
        chunk_udf(lambda: detector.spans, SPANS_TYPE)(text_or_empty(text_column)),
    )


def redact_pii(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Replace ``find_pii`` spans with placeholders such as ``[EMAIL]``. Nulls and texts without PII are unchanged."""
    redacted_text = chunk_udf(lambda: detector.redacted, "string")(
        text_or_empty(text_column)
    )
    return docs.withColumn(text_column, coalesce(redacted_text, text_column))


def _featurize_candidates(texts: pa.Array) -> list[list[tuple]]:
    return [
        [(*span[:3], extract_features(text, span)) for span in candidate_spans(text)]
        for text in texts.to_pylist()
    ]


def _resolve_overlaps(text: str, candidates: list[Span]) -> list[Span]:
    """Keep all rule matches, then greedily add non-overlapping candidates: highest score, longest, earliest first."""
    selected, covered = [], bytearray(len(text))
    ranked = sorted(
        candidates, key=lambda span: (-span.score, span.start - span.end, span.start)
    )
    for span in [*rule_spans(text), *ranked]:
        if span.by_rule or covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))
