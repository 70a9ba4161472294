"""Labelled text spans. Offsets are in code points and the end is exclusive."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, score: double, by_rule: boolean>>"
)


class Span(NamedTuple):
    """A span detected by a fixed rule, or by a model with the given ``score``."""

    kind: str
    start: int
    end: int
    score: float | None = None
    by_rule: bool = True


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind in brackets. Overlapping spans are merged and take the kind of the earliest."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def span_summary(spans: Column, kinds: Iterable[str]) -> list[Column]:
    """Return ``n_<kind>`` and ``base_sha256`` for the rule-based spans, and ``spans`` with all spans formatted."""

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter(spans, lambda span: span.by_rule)
    return [
        *map(count_kind, kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
